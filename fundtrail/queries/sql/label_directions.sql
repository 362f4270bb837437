SELECT
    fund, start_date, end_date, ticker,
    {{direction: shares_delta}} AS shares_direction,
    {{direction: market_value_delta}} AS market_value_direction
FROM {{diff_snapshots}}
