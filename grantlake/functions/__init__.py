"""Column expressions for text, casts, dates, charsets, CSV and JSON."""
