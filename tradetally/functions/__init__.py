"""Column expressions for strict JSON parsing, exact numbers, UTC dates and currency normalization."""
