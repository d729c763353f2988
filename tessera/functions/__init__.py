"""Column expressions (no Python UDFs) and their registration for SQL."""
