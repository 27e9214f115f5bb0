"""Read, modify and audit a bronze table through its change feed."""
