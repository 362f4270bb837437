SELECT delivery_id, line_no, fund, market_value, weight, imputed FROM {{complete_feed}}
