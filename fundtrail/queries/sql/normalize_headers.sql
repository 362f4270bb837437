SELECT *, regexp_replace(lower(header), '[^a-z0-9]', '', 'g') AS header_key
FROM (
    SELECT
        source_id, table_idx,
        CAST(generate_subscripts(headers, 1) - 1 AS INTEGER) AS col_idx,
        unnest(headers) AS header
    FROM {{flatten_headers}}
)
