"""Table-level jobs. Each takes and returns DataFrames and only builds a plan."""
