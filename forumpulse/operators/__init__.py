"""DataFrame steps: preparation, skew-safe joins, text jobs, vocabulary, heads, training, model sets, reports."""
