CAST(coalesce(sum(CAST(CAST($value AS VARCHAR) AS DECIMAL(38, 12))), 0) AS DOUBLE)
