[
    CAST(try_strptime(
        regexp_replace(bare, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
        ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d', '%b %d, %Y', '%B %d, %Y', '%d-%b-%Y']
    ) AS DATE)
    FOR bare IN [regexp_replace({{trimmed: $value}}, '^(\d{4}-\d+-\d+)[ T]\d\d?:\d\d.*', '\1')]
    IF regexp_matches(bare, '\d{4}')
][1]
