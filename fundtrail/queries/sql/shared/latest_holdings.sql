FROM holdings QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY fund)
