WITH lines AS (SELECT * RENAME (row_idx AS line_no) FROM {{project_canonical}}),
dates AS (
    SELECT source_id, coalesce(content_date, CAST(received_at AS DATE)) AS as_of_date
    FROM {{picked_tables}} JOIN {{content_dates}} USING (source_id, table_idx)
)
SELECT fund, as_of_date, ticker, name, shares, market_value, weight, source_id
FROM {{judged_lines: source_id}} JOIN dates USING (source_id)
WHERE reason IS NULL
QUALIFY source_id = max(source_id) OVER (PARTITION BY fund, as_of_date)
