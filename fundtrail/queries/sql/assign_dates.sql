WITH loads AS (
    SELECT
        delivery_id, fund,
        arg_min({{present: date_text}}, line_no) AS cell,
        CAST(min(received_at) AS DATE) AS received_on
    FROM {{feed_text}}
    WHERE fund IS NOT NULL
    GROUP BY ALL
)
SELECT
    delivery_id, fund,
    coalesce(stated, received_on) AS as_of_date,
    stated IS NOT NULL AS from_content
FROM (SELECT *, {{date_text: cell}} AS stated FROM loads)
