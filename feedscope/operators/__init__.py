"""Reusable DataFrame operators: aggregates, anomaly bands, tests and resampling."""
