SELECT delivery_id, line_no, ticker, name FROM {{judged_feed}} WHERE NOT is_junk
