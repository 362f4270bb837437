SELECT source_id, table_idx, header_key, max(first_idx) AS col_idx, min(first_idx) AS leftmost
FROM (
    SELECT source_id, table_idx, header, header_key, min(col_idx) AS first_idx
    FROM {{normalize_headers}}
    GROUP BY ALL
)
GROUP BY ALL
