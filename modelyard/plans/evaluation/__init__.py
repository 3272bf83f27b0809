"""Model evaluation, fairness and explainability jobs."""
