SELECT delivery_id, fund, ticker, line_no, name, shares, market_value, weight
FROM {{judged_feed}}
WHERE reason IS NULL
