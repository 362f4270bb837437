SELECT
    fund, as_of_date,
    row_number() OVER timeline AS snapshot_no,
    lag(as_of_date) OVER timeline AS previous_date,
    lead(as_of_date) OVER timeline AS next_date
FROM (SELECT DISTINCT fund, as_of_date FROM $value)
WINDOW timeline AS (PARTITION BY fund ORDER BY as_of_date)
