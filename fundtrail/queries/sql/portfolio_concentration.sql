WITH fractions AS (
    SELECT
        fund, as_of_date, ticker,
        market_value / sum(market_value) OVER (PARTITION BY fund, as_of_date) AS fraction,
        row_number() OVER (PARTITION BY fund, as_of_date ORDER BY market_value DESC, ticker)
            AS place
    FROM holdings
    WHERE market_value > 0
)
SELECT
    fund, as_of_date,
    count(*) AS n_long,
    arg_min(ticker, place) AS top_ticker,
    100 * sum(fraction) FILTER (place <= 10) AS top10_percent,
    1 / sum(fraction * fraction) AS effective_positions
FROM fractions
GROUP BY fund, as_of_date
