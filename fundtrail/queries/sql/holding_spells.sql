SELECT
    fund, ticker,
    row_number() OVER (PARTITION BY fund, ticker ORDER BY first_date) AS spell_no,
    first_date, last_date, exit_date, n_snapshots
FROM {{runs: fund, ticker}}
