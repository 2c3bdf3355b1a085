"""Column expressions for JSON values, timestamps and type conversions."""
