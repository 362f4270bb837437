SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY market_value_delta DESC, ticker)
        AS sort_order,
    ticker, name, status,
    start_shares AS shares_start, end_shares AS shares_end, shares_delta,
    start_market_value AS market_value_start, end_market_value AS market_value_end,
    market_value_delta,
    start_weight AS weight_start, end_weight AS weight_end
FROM {{hide_positions}}
