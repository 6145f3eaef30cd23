"""Column expressions for numbers, codes, names and JSON payloads."""
