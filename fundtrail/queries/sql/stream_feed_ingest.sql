SELECT fund, as_of_date, ticker, name, shares, market_value, weight, delivery_id
FROM {{clean_loads}} JOIN {{assign_dates}} USING (delivery_id, fund)
WHERE fund IN (SELECT fund FROM holdings)
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY fund, as_of_date)
