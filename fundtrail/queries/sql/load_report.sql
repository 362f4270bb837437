WITH loads AS (
    SELECT
        delivery_id, fund,
        if(verdict = 'valid', as_of_date, NULL) AS as_of_date,
        if(verdict = 'valid', n_positions, NULL) AS n_rows,
        nullif(verdict, 'valid') AS error
    FROM {{validate_records}} JOIN {{assign_dates}} USING (delivery_id, fund)
    WHERE fund IN (SELECT fund FROM holdings)
)
SELECT
    delivery_id, fund, as_of_date, n_rows,
    CASE
        WHEN error IS NOT NULL THEN 'failed'
        WHEN delivery_id = max(delivery_id) OVER (PARTITION BY fund, as_of_date) THEN 'loaded'
        ELSE 'superseded'
    END AS outcome,
    error
FROM loads
