"""Column expressions for splitting and parsing text, exact monetary arithmetic and weekday names."""
