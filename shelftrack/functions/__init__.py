"""Column expressions for text, numbers, dates, JSON and deterministic random values."""
