SELECT
    delivery_id, line_no,
    {{amount: shares}} AS shares,
    {{amount: market_value}} AS market_value,
    {{amount: weight}} AS weight
FROM {{feed_text}}
