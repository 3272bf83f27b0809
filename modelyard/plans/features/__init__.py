"""Feature engineering, feature store and training data sampling jobs."""
