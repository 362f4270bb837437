WITH lookbacks AS (
    SELECT
        fund, lookback_days,
        (
            SELECT max(as_of_date) FROM holdings
            WHERE fund = latest.fund AND as_of_date <= end_date - lookback_days
        ) AS start_date,
        end_date
    FROM (
        SELECT fund, unnest([7, 30, 90]) AS lookback_days, max(as_of_date) AS end_date
        FROM holdings
        GROUP BY fund
    ) AS latest
),
pairs AS (SELECT DISTINCT fund, start_date, end_date FROM lookbacks WHERE start_date IS NOT NULL)
SELECT fund, lookback_days, start_date, end_date, n_added, n_removed, n_resized, aum_delta
FROM lookbacks LEFT JOIN {{figures: holdings}} USING (fund, start_date, end_date)
