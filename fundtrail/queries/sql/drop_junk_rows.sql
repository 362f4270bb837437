SELECT
    delivery_id, line_no, fund, ticker, name, shares, market_value,
    if(imputed, NULL, weight) AS weight
FROM {{judged_feed}}
WHERE fund IS NOT NULL AND NOT is_junk
