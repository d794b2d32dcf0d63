"""Row-level column expressions: each function takes columns and returns a column."""
