"""Column expressions and the allocation rules."""
