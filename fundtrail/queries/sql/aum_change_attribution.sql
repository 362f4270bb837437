SELECT
    fund, start_date, end_date,
    {{total: if(status = 'added', end_market_value, 0)}} AS added_value,
    {{total: if(status = 'removed', -start_market_value, 0)}} AS removed_value,
    fsum(CASE
        WHEN status != 'changed' THEN 0
        WHEN end_shares = 0 THEN market_value_delta
        ELSE shares_delta * (end_market_value / end_shares)
    END) AS resize_effect,
    fsum(if(status = 'changed', market_value_delta, 0)) - resize_effect AS price_effect
FROM {{consecutive_diff: holdings}}
GROUP BY fund, start_date, end_date
