SELECT fund, baseline_date AS start_date, as_of_date AS end_date
FROM {{snapshot_dates}}
WHERE is_latest
