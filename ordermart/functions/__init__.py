"""Column expressions for timestamps, text, numbers and CSV parsing."""
