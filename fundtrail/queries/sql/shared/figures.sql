SELECT
    fund, start_date, end_date,
    {{total: start_market_value}} AS start_aum,
    {{total: end_market_value}} AS end_aum,
    round(end_aum - start_aum, 2) AS aum_delta,
    count(start_shares) AS start_count,
    count(end_shares) AS end_count,
    count(*) FILTER (status = 'added') AS n_added,
    count(*) FILTER (status = 'removed') AS n_removed,
    count(*) FILTER (start_shares != end_shares) AS n_resized,
    count(*) FILTER (start_shares = end_shares) AS n_unchanged
FROM {{diff_of_pairs: $value}}
GROUP BY fund, start_date, end_date
