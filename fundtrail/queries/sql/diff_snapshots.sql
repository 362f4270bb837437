WITH pairs AS (SELECT DISTINCT fund, start_date, end_date FROM compare_requests)
SELECT * FROM {{diff_of_pairs: holdings}}
