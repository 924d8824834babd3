"""Column expressions for timestamps, labels, measures and JSON parsing."""
