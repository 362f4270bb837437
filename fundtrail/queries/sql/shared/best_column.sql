arg_min(col_idx, list_position($value, header_key))
