SELECT
    source_id, row_idx, fund,
    {{present: cells[ticker_col + 1]}} AS ticker,
    {{present: cells[name_col + 1]}} AS name,
    {{present: cells[shares_col + 1]}} AS shares,
    {{present: cells[market_value_col + 1]}} AS market_value,
    {{present: cells[weight_col + 1]}} AS weight
FROM {{picked_tables}} JOIN raw_rows USING (source_id, table_idx)
WHERE len(missing) = 0
