"""The reports and jobs, each a function from input DataFrames to a result DataFrame."""
