SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS n_rows,
    count(DISTINCT load_id) AS n_loads,
    count(DISTINCT fund) AS n_funds,
    count(DISTINCT load_id) FILTER (lag_days > 1) AS n_late_loads,
    CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT *, CAST(received_at AS DATE) - as_of_date AS lag_days FROM snapshot_loads)
GROUP BY hour_start
