WITH largest AS (
    SELECT
        request_id, ticker, name,
        if(metric = 'market_value', market_value_delta, shares_delta) AS delta
    FROM {{hide_positions}} JOIN compare_requests USING (request_id)
    WHERE delta != 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(delta) DESC, ticker) <= top_n
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY delta, ticker) AS sort_order,
    ticker, name, delta
FROM largest
