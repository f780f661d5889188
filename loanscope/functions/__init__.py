"""Column expressions: keyed randomness, cleaning rules and test statistics."""
