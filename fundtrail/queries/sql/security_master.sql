WITH prevailing AS (
    SELECT ticker, name
    FROM holdings
    WHERE name != 'nan'
    GROUP BY ticker, as_of_date, name
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY as_of_date DESC, count(*) DESC, name) = 1
)
SELECT
    ticker, prevailing.name,
    count(DISTINCT nullif(holdings.name, 'nan')) AS n_names,
    count(DISTINCT fund) AS n_funds,
    min(as_of_date) AS first_date,
    max(as_of_date) AS last_date
FROM holdings LEFT JOIN prevailing USING (ticker)
GROUP BY ALL
