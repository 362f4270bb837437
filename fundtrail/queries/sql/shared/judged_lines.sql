-- Every row of `lines` after the cleaning rules, with the reason if they discard it.
WITH parsed AS (
    SELECT * REPLACE (
        -- Unicode upper-cases a sharp s to SS, which DuckDB's upper does not.
        upper(replace({{trimmed: ticker}}, 'ß', 'ss')) AS ticker,
        coalesce({{trimmed: name}}, 'nan') AS name,
        {{amount: shares}} AS shares,
        {{amount: market_value}} AS market_value,
        {{amount: weight}} AS weight
    )
    FROM (SELECT * REPLACE ({{present: ticker}} AS ticker, {{present: name}} AS name) FROM lines)
),
marked AS (SELECT *, coalesce(ticker, '') IN ('', 'NAN', 'TOTAL') AS is_junk FROM parsed),
totals AS (
    SELECT $value, {{total: market_value}} AS load_total
    FROM marked
    WHERE NOT is_junk
    GROUP BY $value
),
weighed AS (
    SELECT
        * REPLACE (coalesce(weight, market_value / nullif(load_total, 0) * 100) AS weight),
        marked.weight IS NULL AS imputed
    FROM marked LEFT JOIN totals USING ($value)
),
faulted AS (
    SELECT *, CASE
        WHEN fund IS NULL THEN 'no_account'
        WHEN is_junk THEN 'junk_ticker'
        WHEN shares IS NULL OR market_value IS NULL OR weight IS NULL THEN 'incomplete'
        WHEN name = '' THEN 'empty_name'
    END AS fault
    FROM weighed
)
SELECT *, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN bool_or(fault = 'empty_name') OVER (PARTITION BY $value) THEN 'load_failed'
    WHEN line_no < max(line_no) OVER (PARTITION BY $value, ticker, fault) THEN 'repeated_ticker'
END AS reason
FROM faulted
