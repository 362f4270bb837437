SELECT fund, ticker, first_date AS valid_from, exit_date AS valid_to, name, shares
FROM {{runs: fund, ticker, name, shares}}
