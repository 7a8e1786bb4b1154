"""Column expressions for time arithmetic, JSON parsing, band predicates and exact statistics."""
