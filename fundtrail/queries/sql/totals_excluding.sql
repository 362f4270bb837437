SELECT request_id, start_aum, end_aum, start_count, end_count FROM {{comparison_summary}}
