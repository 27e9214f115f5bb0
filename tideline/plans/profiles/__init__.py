"""Build the current profile, history and quarantine tables from the change feed."""
