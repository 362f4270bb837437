WITH snapshots AS (
    SELECT
        fund, as_of_date,
        count(*) AS holdings_count,
        count(*) FILTER (name = 'nan') AS n_unnamed,
        CAST(round(sum(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38, 12))), 4) AS DOUBLE)
            AS weight_sum,
        list((ticker, shares, market_value) ORDER BY ticker) AS positions
    FROM holdings
    GROUP BY fund, as_of_date
)
SELECT
    * EXCLUDE (positions),
    weight_sum < 98 OR weight_sum > 102 AS weights_off,
    ifnull(positions = lag(positions) OVER timeline, false) AS is_stale,
    ifnull(holdings_count < lag(holdings_count) OVER timeline / 2, false) AS is_shrunk
FROM snapshots
WINDOW timeline AS (PARTITION BY fund ORDER BY as_of_date)
