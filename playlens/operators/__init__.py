"""Table-to-table operators: pure functions from DataFrames to a DataFrame."""
