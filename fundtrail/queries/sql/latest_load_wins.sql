SELECT
    load_id, fund, as_of_date,
    count(*) AS n_rows,
    if(lead(load_id) OVER rivals IS NULL, 'loaded', 'superseded') AS outcome,
    lead(load_id) OVER rivals AS replaced_by
FROM (SELECT DISTINCT * FROM snapshot_loads)
GROUP BY load_id, fund, as_of_date
WINDOW rivals AS (PARTITION BY fund, as_of_date ORDER BY load_id)
