SELECT fund, as_of_date, ticker, upper(ticker) = 'ZWEEP' AS is_listed FROM holdings
