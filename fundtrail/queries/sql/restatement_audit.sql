SELECT
    fund, as_of_date, ticker,
    if(kept.name IS NULL, 'insert', if(sent.name IS NULL, 'delete', 'update')) AS action,
    kept.name AS old_name, sent.name AS new_name,
    kept.shares AS old_shares, sent.shares AS new_shares,
    kept.market_value AS old_market_value, sent.market_value AS new_market_value
FROM (FROM holdings SEMI JOIN snapshot_loads USING (fund, as_of_date)) AS kept
FULL JOIN (FROM {{newest_loads}} SEMI JOIN holdings USING (fund, as_of_date)) AS sent
    USING (fund, as_of_date, ticker)
WHERE kept.name IS DISTINCT FROM sent.name
    OR kept.shares != sent.shares
    OR kept.market_value != sent.market_value
