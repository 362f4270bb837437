WITH totals AS (
    SELECT
        fund, as_of_date,
        round({{total: market_value}}, 2) AS total_aum,
        count(*) AS holdings_count
    FROM holdings
    GROUP BY fund, as_of_date
)
SELECT
    *,
    round(total_aum - lag(total_aum) OVER timeline, 2) AS aum_delta,
    holdings_count - lag(holdings_count) OVER timeline AS holdings_delta,
    {{direction: aum_delta}} AS aum_direction,
    avg(total_aum) OVER (timeline RANGE INTERVAL 29 DAYS PRECEDING) AS avg_aum_30d,
    round(max(total_aum) OVER timeline - total_aum, 2) AS below_peak
FROM totals
WINDOW timeline AS (PARTITION BY fund ORDER BY as_of_date)
