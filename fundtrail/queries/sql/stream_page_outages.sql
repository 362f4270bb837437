WITH states AS (
    SELECT *, capture_id IN (SELECT capture_id FROM captures WHERE ok AND kind = 'page') AS is_up
    FROM capture_runs
),
runs AS (
    SELECT
        *,
        count(*) FILTER (is_up) OVER attempts AS island,
        lead(started_at) OVER attempts AS next_started_at
    FROM states
    WINDOW attempts AS (PARTITION BY page_url ORDER BY capture_id)
)
SELECT
    page_url,
    min(capture_id) AS first_capture_id,
    arg_min(started_at, capture_id) AS began_at,
    count(*) AS n_runs,
    arg_max_null(next_started_at, capture_id) AS recovered_at
FROM runs
WHERE NOT is_up
GROUP BY page_url, island
