WITH loaded AS {{newest_loads}}
SELECT * FROM {{upserted: loaded}}
