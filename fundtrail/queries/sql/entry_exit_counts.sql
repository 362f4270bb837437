SELECT request_id, n_added, n_removed FROM {{comparison_summary}}
