SELECT fund, as_of_date, {{total: market_value}} AS total_aum, count(ticker) AS holdings_count
FROM (
    SELECT fund, start_date AS as_of_date FROM compare_requests
    UNION
    SELECT fund, end_date FROM compare_requests
)
LEFT JOIN holdings USING (fund, as_of_date)
GROUP BY fund, as_of_date
