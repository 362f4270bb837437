SELECT fund, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_missing
FROM {{calendar: holdings}}
JOIN (SELECT DISTINCT as_of_date AS day FROM holdings) ON day > as_of_date AND day < next_date
GROUP BY fund, as_of_date
