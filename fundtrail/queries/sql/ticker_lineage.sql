WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([old_ticker, new_ticker]) AS a, unnest([new_ticker, old_ticker]) AS b
    FROM {{ticker_changes}}
),
reach AS (
    SELECT a AS ticker, a AS relative FROM links
    UNION
    SELECT ticker, b FROM reach JOIN links ON relative = a
)
SELECT
    ticker,
    min(relative) AS lineage,
    count(*) AS n_tickers,
    first(relative ORDER BY last_date DESC, relative) AS current_ticker
FROM reach
JOIN (SELECT ticker AS relative, max(as_of_date) AS last_date FROM holdings GROUP BY ALL)
    USING (relative)
GROUP BY ticker
