"""Triggered streaming flows and the tables they update incrementally."""
