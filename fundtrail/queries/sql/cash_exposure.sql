SELECT
    fund, as_of_date,
    count(*) FILTER (is_cash) AS n_cash,
    round({{total: if(is_cash, market_value, 0)}}, 2) AS cash_value,
    count(*) FILTER (NOT is_cash) AS n_invested,
    round({{total: if(is_cash, 0, market_value)}}, 2) AS invested_value,
    100 * cash_value / nullif(cash_value + invested_value, 0) AS cash_percent
FROM (SELECT *, {{is_cash}} AS is_cash FROM holdings)
GROUP BY fund, as_of_date
