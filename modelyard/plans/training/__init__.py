"""Model training, tuning, retraining and scoring jobs."""
