"""Column expressions: day arithmetic, flags and the measure registry."""
