"""Pipeline runs across all tables: scheduled updates, full refreshes and delete propagation."""
