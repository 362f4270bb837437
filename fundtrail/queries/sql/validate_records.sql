SELECT
    delivery_id, fund,
    count(*) AS n_lines,
    count(*) FILTER (fault = 'junk_ticker') AS n_junk,
    count(*) FILTER (fault = 'incomplete') AS n_incomplete,
    count(*) FILTER (fault = 'empty_name') AS n_invalid,
    count(*) FILTER (fault IS NULL) AS n_valid,
    count(DISTINCT ticker) FILTER (fault IS NULL) AS n_positions,
    if(n_invalid > 0, 'invalid_record', if(n_valid = 0, 'nothing_to_load', 'valid')) AS verdict
FROM {{judged_feed}}
WHERE fund IS NOT NULL
GROUP BY delivery_id, fund
