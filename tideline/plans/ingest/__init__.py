"""Topic ingestion into bronze tables and archive sinks, and recovery from those sinks."""
