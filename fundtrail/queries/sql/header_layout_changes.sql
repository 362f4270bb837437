WITH layouts AS (
    SELECT
        source_id, fund,
        coalesce(list_sort(list(DISTINCT header_key) FILTER (header_key != '')), []) AS keys
    FROM raw_tables
    JOIN {{pick_tables}} USING (source_id, table_idx)
    LEFT JOIN {{normalize_headers}} USING (source_id, table_idx)
    GROUP BY source_id, fund
),
steps AS (
    SELECT *, lag(source_id) OVER sources AS previous_source_id, lag(keys) OVER sources AS former
    FROM layouts
    WINDOW sources AS (PARTITION BY fund ORDER BY source_id)
)
SELECT
    source_id, fund, previous_source_id,
    [key FOR key IN keys IF NOT list_contains(former, key)] AS added_keys,
    [key FOR key IN former IF NOT list_contains(keys, key)] AS dropped_keys
FROM steps
WHERE keys != former
