SELECT fund, start_date, end_date, ticker, status FROM {{diff_snapshots}}
