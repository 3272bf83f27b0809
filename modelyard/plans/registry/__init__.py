"""Training logs, model versions and approvals."""
