"""Column expressions for dates, text and numbers."""
