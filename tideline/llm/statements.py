"""DuckDB reference SQL that defines the expected results of the exact corpus queries."""

from pathlib import Path


def load_query_sql(query_name: str) -> str:
    """Load `<query_name>.sql`, which reads from views named after the corpus tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text("utf-8")
