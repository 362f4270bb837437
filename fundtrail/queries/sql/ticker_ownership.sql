SELECT
    ticker,
    count(*) AS n_funds,
    count(*) FILTER (shares < 0) AS n_short,
    round({{total: market_value}}, 2) AS total_market_value,
    first(fund ORDER BY market_value DESC, fund) AS top_fund,
    max(market_value) AS top_market_value
FROM {{latest_holdings}}
GROUP BY ticker
