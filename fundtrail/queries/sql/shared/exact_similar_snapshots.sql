WITH invested AS (
    SELECT *, count(*) OVER (PARTITION BY fund, as_of_date) AS size
    FROM holdings
    WHERE NOT {{is_cash}}
)
SELECT
    as_of_date, a.fund AS fund_a, b.fund AS fund_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM invested AS a JOIN invested AS b USING (as_of_date, ticker)
WHERE a.fund < b.fund
GROUP BY as_of_date, a.fund, b.fund, a.size, b.size
HAVING similarity >= 0.8
