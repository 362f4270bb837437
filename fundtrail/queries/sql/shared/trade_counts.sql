SELECT ticker, count(*) AS n_trades FROM {{daily_change_log}} GROUP BY ticker
