"""Spark data pipelines for tabular models, from raw data ingestion to endpoint monitoring."""

__version__ = "0.1.0"
