SELECT
    fund, as_of_date, ticker,
    market_value / shares AS price,
    median(price) OVER quotes AS median_price,
    count(*) OVER quotes AS n_funds
FROM holdings
WHERE shares > 0 AND market_value > 0
WINDOW quotes AS (PARTITION BY ticker, as_of_date)
QUALIFY n_funds >= 3 AND (price > 1.25 * median_price OR price < 0.8 * median_price)
