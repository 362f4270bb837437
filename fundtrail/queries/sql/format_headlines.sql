WITH labels AS (
    SELECT
        request_id,
        list(
            {{plus: delta}} || format(if(metric = 'market_value', '{:,.2f}', '{:,.0f}'), delta)
            ORDER BY sort_order
        ) AS mover_labels
    FROM {{top_movers}} JOIN compare_requests USING (request_id)
    GROUP BY request_id
)
SELECT
    request_id,
    {{whole_dollars: start_aum}} AS start_aum,
    {{whole_dollars: end_aum}} AS end_aum,
    {{whole_dollars: aum_delta}} AS aum_delta,
    format('{:+d}', holdings_delta) AS holdings_delta,
    n_added || ' new / ' || n_removed || ' sold' AS activity,
    coalesce(mover_labels, []) AS mover_labels
FROM {{comparison_summary}} LEFT JOIN labels USING (request_id)
