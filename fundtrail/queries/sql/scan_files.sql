SELECT
    file_path, fund,
    lower(string_split(file_path, '.')[-1]) AS ext,
    octet_length(content) AS n_bytes,
    len(string_split(file_path, '/')) = 2 AS top_level,
    row_number() OVER (PARTITION BY fund ORDER BY string_split(file_path, '/')) AS load_order
FROM archive_files
WHERE regexp_full_match(string_split(file_path, '/')[-1], '(?is).+\.(csv|xlsx|xlsm|xls)')
