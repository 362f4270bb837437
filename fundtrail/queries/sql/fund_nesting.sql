WITH RECURSIVE holds AS (
    SELECT fund AS holder, ticker FROM {{latest_holdings}} WHERE ticker IN (SELECT fund FROM holdings)
),
walks AS (
    SELECT holder AS fund, ticker AS held_fund, 1 AS steps FROM holds
    UNION
    SELECT fund, ticker, steps + 1
    FROM walks JOIN holds ON held_fund = holder
    WHERE steps < (SELECT count(DISTINCT holder) FROM holds)
)
SELECT fund, held_fund, min(steps) AS depth FROM walks GROUP BY fund, held_fund
