SELECT * FROM {{replace_snapshots}}
