SELECT fund, start_date, end_date, ticker, name, status, shares_delta, market_value_delta
FROM {{consecutive_diff: holdings}}
WHERE start_shares IS DISTINCT FROM end_shares
