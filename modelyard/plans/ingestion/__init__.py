"""File ingestion and export jobs."""
