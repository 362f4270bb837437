FROM raw_tables
JOIN {{pick_tables}} USING (source_id, table_idx)
JOIN {{resolve_aliases}} USING (source_id, table_idx)
