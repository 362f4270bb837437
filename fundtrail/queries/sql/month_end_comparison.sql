WITH months AS (
    SELECT
        fund,
        CAST(date_trunc('month', as_of_date) AS DATE) AS month_start,
        arg_min_null(previous_date, as_of_date) AS start_date,
        max(as_of_date) AS end_date
    FROM {{calendar: holdings}}
    GROUP BY ALL
),
pairs AS (SELECT fund, start_date, end_date FROM months WHERE start_date IS NOT NULL)
SELECT
    fund, month_start, start_date, end_date, n_added, n_removed, n_resized, n_unchanged, aum_delta
FROM months JOIN {{figures: holdings}} USING (fund, start_date, end_date)
