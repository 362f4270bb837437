SELECT fund, as_of_date, ticker, {{is_cash}} AS is_cash FROM holdings
