"""Monitoring for the inputs and predictions of deployed models."""
