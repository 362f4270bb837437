WITH pairs AS {{comparison_pairs}},
largest AS (
    FROM {{diff_of_pairs: holdings}}
    WHERE shares_delta != 0
    QUALIFY row_number() OVER (PARTITION BY fund ORDER BY abs(shares_delta) DESC, ticker) <= 12
)
SELECT
    fund, start_date, end_date, start_date = end_date AS same_date, n_snapshots,
    start_aum, end_aum, aum_delta, start_count, end_count, n_added, n_removed, n_resized,
    coalesce(movers, []) AS movers
FROM {{figures: holdings}}
JOIN (SELECT fund, count(DISTINCT as_of_date) AS n_snapshots FROM holdings GROUP BY fund)
    USING (fund)
LEFT JOIN (
    SELECT fund, list(ticker ORDER BY shares_delta, ticker) AS movers FROM largest GROUP BY fund
) USING (fund)
