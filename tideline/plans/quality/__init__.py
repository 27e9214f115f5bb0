"""Data quality: message validation, rejects, schema drift and expectation metrics."""
