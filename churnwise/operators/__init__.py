"""DataFrame operators: each takes DataFrames and plain arguments and returns a lazy DataFrame."""
