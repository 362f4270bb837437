SELECT as_of_date, list(market_value ORDER BY market_value) AS market_values
FROM holdings
GROUP BY as_of_date
