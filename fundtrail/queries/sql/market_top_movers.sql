WITH flows AS (
    SELECT
        end_date, ticker,
        round({{total: market_value_delta}}, 2) AS net_value_delta,
        count(*) FILTER (shares_delta > 0) AS n_buyers,
        count(*) FILTER (shares_delta < 0) AS n_sellers
    FROM {{daily_change_log}}
    WHERE NOT {{is_cash}}
    GROUP BY end_date, ticker
)
SELECT
    end_date,
    row_number() OVER (PARTITION BY end_date ORDER BY abs(net_value_delta) DESC, ticker)
        AS mover_rank,
    ticker, net_value_delta, n_buyers, n_sellers
FROM flows
WHERE net_value_delta != 0
QUALIFY mover_rank <= 12
