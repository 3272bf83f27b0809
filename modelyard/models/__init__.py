"""Training, tuning, scoring and explaining models on distributed data."""
