"""Column expressions for strings, numbers, timestamps, random values, JSON and XML."""
