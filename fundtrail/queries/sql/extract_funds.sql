WITH named AS (
    SELECT
        capture_id,
        regexp_extract(body, 'FundName\s*=\s*["'']([^"'']+)["'']', 1) AS written,
        nullif({{trimmed: written}}, '') AS symbol
    FROM captures
    WHERE ok AND kind = 'page'
)
SELECT capture_id, upper(coalesce(symbol, default_fund)) AS fund, symbol IS NOT NULL AS from_page
FROM capture_runs LEFT JOIN named USING (capture_id)
