"""Structured Streaming jobs: continuous loads, bucket metrics and anomaly alerts."""
