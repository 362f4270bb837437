SELECT * EXCLUDE (status, shares_delta, market_value_delta) FROM {{diff_snapshots}}
