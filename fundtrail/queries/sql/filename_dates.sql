WITH stems AS (
    SELECT
        file_path,
        replace(regexp_replace(string_split(file_path, '/')[-1], '(.)\.[^.]+$', '\1'), '_', '-')
            AS stem
    FROM archive_files
)
SELECT
    file_path,
    CAST(coalesce(
        try_strptime(regexp_extract(stem, '\d{4}-\d\d-\d\d'), '%Y-%m-%d'),
        try_strptime(regexp_extract(stem, '\d\d-\d\d-\d{4}'), '%m-%d-%Y')
    ) AS DATE) AS filename_date
FROM stems
