SELECT
    fund, start_date, end_date, ticker,
    coalesce(later.name, earlier.name) AS name,
    earlier.shares AS start_shares, later.shares AS end_shares,
    earlier.market_value AS start_market_value, later.market_value AS end_market_value,
    earlier.weight AS start_weight, later.weight AS end_weight,
    if(earlier.name IS NULL, 'added', if(later.name IS NULL, 'removed', 'changed')) AS status,
    ifnull(later.shares, 0) - ifnull(earlier.shares, 0) AS shares_delta,
    ifnull(later.market_value, 0) - ifnull(earlier.market_value, 0) AS market_value_delta
FROM (FROM pairs JOIN $value USING (fund) WHERE as_of_date = start_date) AS earlier
FULL JOIN (FROM pairs JOIN $value USING (fund) WHERE as_of_date = end_date) AS later
    USING (fund, start_date, end_date, ticker)
