SELECT
    $value,
    min(as_of_date) AS first_date,
    max(as_of_date) AS last_date,
    arg_max_null(next_date, as_of_date) AS exit_date,
    count(*) AS n_snapshots
FROM (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY $value ORDER BY as_of_date) AS island
    FROM holdings JOIN {{calendar: holdings}} USING (fund, as_of_date)
)
GROUP BY $value, island
