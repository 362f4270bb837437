WITH invested AS (
    SELECT *, count(*) OVER (PARTITION BY fund) AS size
    FROM {{latest_holdings}}
    WHERE NOT {{is_cash}}
)
SELECT
    a.fund AS fund_a, b.fund AS fund_b,
    count(*) AS n_shared,
    a.size + b.size - n_shared AS n_either,
    n_shared / n_either AS similarity,
    {{total: least(a.weight, b.weight)}} AS weight_overlap
FROM invested AS a JOIN invested AS b ON a.ticker = b.ticker AND a.fund < b.fund
GROUP BY a.fund, b.fund, a.size, b.size
HAVING 2 * n_shared >= n_either
