SELECT source_id, fund, len(missing) = 0 AS is_complete, missing FROM {{picked_tables}}
