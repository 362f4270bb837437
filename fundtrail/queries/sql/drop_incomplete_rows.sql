SELECT delivery_id, line_no, fund, ticker, name, shares, market_value, weight
FROM {{complete_feed}}
