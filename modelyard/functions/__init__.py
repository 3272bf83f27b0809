"""Column expressions built from native Spark functions, and small conversion helpers for use inside tasks."""
