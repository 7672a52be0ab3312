"""Anomaly detection and alerting for 15-minute time series."""
