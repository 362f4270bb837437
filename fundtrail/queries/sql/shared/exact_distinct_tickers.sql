SELECT
    coalesce(month, 'all') AS period,
    count(*) AS n_rows,
    count(DISTINCT ticker) AS n_tickers,
    count(DISTINCT (fund, ticker)) AS n_positions
FROM (SELECT *, strftime(as_of_date, '%Y-%m') AS month FROM holdings)
GROUP BY ROLLUP (month)
