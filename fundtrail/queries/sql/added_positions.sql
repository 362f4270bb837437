SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY end_market_value DESC, ticker)
        AS sort_order,
    ticker, name, end_shares AS shares, end_market_value AS market_value, end_weight AS weight
FROM {{hide_positions}}
WHERE start_shares IS NULL
