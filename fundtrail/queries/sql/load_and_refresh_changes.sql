WITH merged AS {{replace_snapshots}},
pairs AS (
    SELECT fund, previous_date AS start_date, as_of_date AS end_date
    FROM {{calendar: merged}} AS own
    WHERE previous_date IS NOT NULL AND EXISTS (
        FROM snapshot_loads AS loads
        WHERE loads.fund = own.fund AND loads.as_of_date IN (own.previous_date, own.as_of_date)
    )
)
SELECT fund, start_date, end_date, n_added, n_removed, n_resized, aum_delta
FROM {{figures: merged}}
