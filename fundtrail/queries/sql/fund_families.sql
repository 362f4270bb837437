WITH RECURSIVE links AS (
    SELECT unnest([fund_a, fund_b]) AS a, unnest([fund_b, fund_a]) AS b FROM {{fund_overlap}}
),
reach AS (
    SELECT DISTINCT fund, fund AS relative FROM holdings
    UNION
    SELECT fund, b FROM reach JOIN links ON relative = a
)
SELECT fund, min(relative) AS family, count(*) AS family_size FROM reach GROUP BY fund
