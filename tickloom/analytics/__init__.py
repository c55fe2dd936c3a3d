"""Reports over trades and feed captures. Each takes DataFrames and returns a DataFrame."""
