"""Column expressions: text keys, parsing and exact price statistics."""
