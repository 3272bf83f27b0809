"""Column definitions for the input tables, and views shared across jobs."""
