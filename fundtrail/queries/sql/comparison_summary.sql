SELECT
    request_id,
    {{total: start_market_value}} AS start_aum,
    {{total: end_market_value}} AS end_aum,
    round(end_aum - start_aum, 2) AS aum_delta,
    {{direction: aum_delta}} AS aum_direction,
    count(start_shares) AS start_count,
    count(end_shares) AS end_count,
    end_count - start_count AS holdings_delta,
    {{direction: holdings_delta}} AS holdings_direction,
    count(*) FILTER (status = 'added') AS n_added,
    count(*) FILTER (status = 'removed') AS n_removed,
    coalesce(n_dates, 0) AS n_snapshots,
    start_date = end_date AS same_date
FROM compare_requests
LEFT JOIN {{request_diff: 'exclude'}} USING (request_id)
LEFT JOIN (SELECT fund, count(DISTINCT as_of_date) AS n_dates FROM holdings GROUP BY fund)
    USING (fund)
GROUP BY request_id, n_dates, start_date, end_date
