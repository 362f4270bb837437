SELECT DISTINCT fund, as_of_date, ticker, name, shares, market_value, weight, load_id
FROM snapshot_loads
QUALIFY load_id = max(load_id) OVER (PARTITION BY fund, as_of_date)
