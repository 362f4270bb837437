"""Analytics on stored holdings. Each function takes DataFrames and returns a DataFrame."""
