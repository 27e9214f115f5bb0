"""Monitoring of record completeness, latency, duplicates and volume."""
