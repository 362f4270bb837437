SELECT * EXCLUDE (status, weight_start, weight_end)
    REPLACE (row_number() OVER (PARTITION BY request_id ORDER BY sort_order) AS sort_order)
FROM {{all_positions}}
WHERE shares_start != shares_end
