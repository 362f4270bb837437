SELECT
    source_id, table_idx,
    [
        {{trimmed: ifnull(array_to_string([level FOR level IN levels IF level != 'nan'], ' '), '')}}
        FOR levels IN header_levels
    ] AS headers
FROM raw_tables
