SELECT fund, as_of_date, ticker, name, shares, market_value, weight FROM $value
UNION ALL
FROM holdings ANTI JOIN $value USING (fund, as_of_date)
