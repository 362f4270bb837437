WITH first_cells AS (
    SELECT
        source_id, table_idx, header_key AS date_key,
        arg_min({{present: cells[col_idx + 1]}}, row_idx) AS cell
    FROM {{key_columns}} JOIN raw_rows USING (source_id, table_idx)
    WHERE header_key IN ('date', 'asofdate', 'asof')
    GROUP BY ALL
),
found AS (
    FROM (SELECT *, {{date_text: cell}} AS content_date FROM first_cells)
    WHERE content_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_id, table_idx
        ORDER BY list_position(['date', 'asofdate', 'asof'], date_key)
    ) = 1
)
SELECT source_id, table_idx, content_date, date_key
FROM raw_tables LEFT JOIN found USING (source_id, table_idx)
