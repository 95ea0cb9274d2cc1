"""The scoring plan, every job as a function of (spark, data folder), and DuckDB statements of their results."""
