"""Column expressions for timestamps, JSON and page titles."""
