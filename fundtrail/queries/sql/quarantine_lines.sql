SELECT delivery_id, line_no, account, stock_ticker, security_name, reason
FROM {{judged_feed}}
WHERE reason IS NOT NULL
