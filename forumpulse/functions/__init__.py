"""Column expressions: the text rules, portable hashes, UTC dates and state names."""
