SELECT DISTINCT
    delivery_id, line_no, received_at, date_text, account, stock_ticker, security_name,
    upper({{present: account}}) AS fund,
    stock_ticker AS ticker, security_name AS name, shares, market_value, weightings AS weight
FROM feed_lines
