"""Dashboards, alarms, rollouts and capacity planning for model endpoints."""
