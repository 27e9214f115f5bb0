"""Change data capture on PySpark: from a message topic to current-state and history tables."""

__version__ = "0.1.0"
