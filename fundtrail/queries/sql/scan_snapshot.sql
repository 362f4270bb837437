SELECT * FROM holdings WHERE as_of_date = DATE '2024-05-31'
