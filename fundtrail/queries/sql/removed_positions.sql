SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY start_market_value DESC, ticker)
        AS sort_order,
    ticker, name, start_shares AS shares, start_market_value AS market_value, start_weight AS weight
FROM {{hide_positions}}
WHERE end_shares IS NULL
