SELECT delivery_id, fund, ticker, max(line_no) AS line_no FROM {{complete_feed}} GROUP BY ALL
