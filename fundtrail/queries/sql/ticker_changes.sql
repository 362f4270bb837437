WITH lone AS (
    FROM {{consecutive_diff: holdings}}
    WHERE status != 'changed' AND name != 'nan'
    QUALIFY count(*) OVER (PARTITION BY fund, end_date, name, status) = 1
)
SELECT
    fund, start_date, end_date,
    sold.ticker AS old_ticker, opened.ticker AS new_ticker, name,
    sold.start_shares AS old_shares, opened.end_shares AS new_shares
FROM lone AS sold JOIN lone AS opened USING (fund, start_date, end_date, name)
WHERE sold.status = 'removed' AND opened.status = 'added'
