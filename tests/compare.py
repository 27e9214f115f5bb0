"""Helpers for comparing Spark results against DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run `statement` in an in-memory DuckDB database with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, e.g. {sorted(extra, key=repr)[:3]};\n"
        f"{len(missing)} missing rows, e.g. {sorted(missing, key=repr)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def _rows(table: pa.Table) -> Counter:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_floating(column.type):
            return [value and f"{value:.12g}" for value in column.to_pylist()]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns)))
