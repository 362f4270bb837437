WITH invested AS (
    SELECT *, if(start_shares > 0 AND end_shares > 0, end_shares / start_shares, NULL) AS ratio
    FROM {{consecutive_diff: holdings}}
    WHERE NOT {{is_cash}}
), flows AS (
    SELECT fund, end_date, if(count(ratio) >= 3, median(ratio), 1) AS flow_ratio
    FROM invested
    GROUP BY fund, end_date
)
SELECT
    fund, start_date, end_date, ticker, flow_ratio,
    ifnull(start_shares, 0) * flow_ratio AS expected_shares,
    ifnull(end_shares, 0) - expected_shares AS active_shares,
    if(active_shares > 0, 'buy', 'sell') AS side
FROM invested JOIN flows USING (fund, end_date)
WHERE abs(active_shares) > 0.01 * abs(expected_shares)
