WITH loaded AS {{newest_loads}},
latest AS (
    FROM {{consecutive_diff: loaded}} QUALIFY end_date = max(end_date) OVER (PARTITION BY fund)
)
SELECT fund, start_date, end_date, ticker, status, shares_delta, market_value_delta
FROM latest
WHERE start_shares IS DISTINCT FROM end_shares
