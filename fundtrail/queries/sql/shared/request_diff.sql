SELECT request_id, diff.* EXCLUDE (fund, start_date, end_date)
FROM compare_requests JOIN {{diff_snapshots}} AS diff USING (fund, start_date, end_date)
WHERE NOT (cash_mode IN ($value) AND {{is_cash}})
    AND NOT (listed_mode IN ($value) AND upper(ticker) IS NOT DISTINCT FROM upper(listed_ticker))
