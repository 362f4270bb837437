WITH loaded AS {{stream_feed_ingest}}
SELECT * FROM {{upserted: loaded}}
