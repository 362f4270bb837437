CASE WHEN $value > 0 THEN 'Up' WHEN $value < 0 THEN 'Down' WHEN $value = 0 THEN 'Flat' END
