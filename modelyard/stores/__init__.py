"""State persisted between job runs: feature groups, the model registry, baselines and hourly reports."""
