SELECT
    source_id,
    coalesce(min(ticker_table), min(table_idx)) AS table_idx,
    min(ticker_table) IS NOT NULL AS has_ticker,
    count(*) AS n_tables
FROM raw_tables
LEFT JOIN (
    SELECT source_id, min(table_idx) AS ticker_table
    FROM {{normalize_headers}}
    WHERE header_key IN ('ticker', 'symbol', 'stockticker')
    GROUP BY source_id
) USING (source_id)
GROUP BY source_id
