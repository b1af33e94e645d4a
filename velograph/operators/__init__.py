"""DataFrame operators: every function takes and returns DataFrames and never collects rows."""
