SELECT
    fund, as_of_date, snapshot_no,
    coalesce(previous_date, as_of_date) AS baseline_date,
    next_date IS NULL AS is_latest
FROM {{calendar: holdings}}
