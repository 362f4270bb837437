SELECT
    fund, as_of_date, load_id,
    round({{total: market_value}}, 2) AS total_aum,
    count(*) AS holdings_count,
    n_loads
FROM {{newest_loads}}
JOIN (SELECT fund, as_of_date, count(DISTINCT load_id) AS n_loads FROM snapshot_loads GROUP BY ALL)
    USING (fund, as_of_date)
GROUP BY fund, as_of_date, load_id, n_loads
