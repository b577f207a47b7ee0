"""Table-level jobs: each operator maps DataFrames to a DataFrame."""
