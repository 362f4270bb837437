WITH trades AS (
    SELECT
        fund,
        CAST(date_trunc('month', end_date) AS DATE) AS month_start,
        CASE
            WHEN ifnull(end_shares, 0) = 0 THEN -ifnull(start_market_value, 0)
            ELSE shares_delta * (end_market_value / end_shares)
        END AS trade
    FROM {{consecutive_diff: holdings}}
),
months AS (
    SELECT
        fund,
        CAST(date_trunc('month', as_of_date) AS DATE) AS month_start,
        {{total: market_value}} / count(DISTINCT as_of_date) AS avg_aum
    FROM holdings
    GROUP BY ALL
)
SELECT
    fund, month_start,
    fsum(greatest(trade, 0)) AS bought,
    fsum(greatest(-trade, 0)) AS sold,
    avg_aum,
    if(avg_aum > 0, least(bought, sold) / avg_aum, NULL) AS turnover
FROM months LEFT JOIN trades USING (fund, month_start)
GROUP BY fund, month_start, avg_aum
