WITH pairs AS (
    SELECT fund, previous_date AS start_date, as_of_date AS end_date
    FROM {{calendar: $value}}
    WHERE previous_date IS NOT NULL
)
FROM {{diff_of_pairs: $value}}
