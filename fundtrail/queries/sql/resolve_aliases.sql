WITH keyed AS (
    SELECT *, [
        'weight', 'weighting', 'weightings', 'percentofnav', 'weightofnav',
        'percentofnetassets', 'pctofnav', 'percentmarketvalue'
    ] AS weight_keys
    FROM raw_tables LEFT JOIN {{key_columns}} USING (source_id, table_idx)
),
resolved AS (
    SELECT
        source_id, table_idx,
        {{best_column: ['ticker', 'symbol', 'stockticker']}} AS ticker_col,
        {{best_column: ['name', 'holding', 'security', 'securityname']}} AS name_col,
        {{best_column: ['shares', 'shs', 'sharesparvalue']}} AS shares_col,
        {{best_column: ['marketvalue', 'marketvalueusd']}} AS market_value_col,
        coalesce(
            {{best_column: weight_keys}},
            arg_min(col_idx, leftmost) FILTER (
                header_key LIKE '%weight%' AND NOT regexp_matches(header_key, 'average|avg')
            )
        ) AS weight_col
    FROM keyed
    GROUP BY source_id, table_idx
)
SELECT
    *,
    if(market_value_col IS NULL, ['market_value'], []) || if(name_col IS NULL, ['name'], [])
        || if(shares_col IS NULL, ['shares'], []) || if(ticker_col IS NULL, ['ticker'], [])
        AS missing
FROM resolved
