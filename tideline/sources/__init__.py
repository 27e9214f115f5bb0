"""Data sources and storage: topics, Parquet tables and change feeds."""
