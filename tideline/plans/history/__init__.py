"""Query, validate and maintain a profile history table."""
