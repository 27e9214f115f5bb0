"""Helpers for building test rows and tables. All names and addresses are fictional."""

import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.sources.datasets import DATASETS, Dataset
from tideline.sources.tables import to_nullable_schema

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `BASE_TIMESTAMP`."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def payload(user: object = "ann", language: object = "en", **overrides: object) -> str:
    """Build a profile JSON payload from valid defaults and overrides. Omit fields set to `...`."""
    profile = {
        "user_id": user,
        "email": f"{user}@mail.example",
        "first_name": "First",
        "last_name": "Last",
        "last_login": "2025-03-01T00:00:00Z",
        "registration_date": "2024-02-29",
        "preferences": {"language": language, "notifications": "sms"},
        "subscription_level": "Free",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in profile.items() if value is not ...}
    )


def make_record(
    offset: int, user: str = "ann", language: str | None = "en", **columns: object
) -> dict:
    """Build a profile topic record, timestamped at minute `offset` unless `record_ts` is given."""
    return {
        "record_key": user.encode(),
        "record_value": payload(user, language).encode(),
        "topic": "profiles",
        "topic_partition": 0,
        "record_offset": offset,
        "record_ts": at(offset),
        "timestamp_type": 0,
        **columns,
    }


def landed(
    offset: int, user: str = "ann", language: str | None = "en", **columns: object
) -> dict:
    """Build a bronze or sink row: a profile topic record plus the ingestion columns."""
    return {
        **make_record(offset, user, language),
        "record_id": f"id-{offset}",
        "value_str": payload(user, language),
        "ingest_time": at(1000),
        **columns,
    }


def change(row: dict, version: int = 1, kind: str = "insert") -> dict:
    """Convert a bronze row to a change feed row by adding the change type and commit metadata."""
    commit_metadata = {
        "_commit_version": version,
        "_commit_timestamp": at(1000 + version),
    }
    return {**row, "_change_type": kind, **commit_metadata}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with a nullable schema from dicts or tuples."""
    schema = to_nullable_schema(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *expressions: str) -> list:
    """Collect sorted results, nulls first: scalars for one column or expression, else tuples."""
    table = (df.selectExpr(*expressions) if expressions else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition of `df`."""
    return max(Counter(values(df, "spark_partition_id()")).values())


class DataFolder:
    """A data directory in which every table starts empty and files are appended in order."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._files = 0
        for dataset in DATASETS:
            Path(dataset.path(self.path)).mkdir(parents=True)

    def add(self, dataset: Dataset, rows: list[dict]) -> str:
        """Write `rows` as the table's latest Parquet file and return the table path."""
        self._files += 1
        file_path = f"{dataset.path(self.path)}/part-{self._files}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(dataset.schema)), file_path
        )
        os.utime(file_path, (BASE_TIMESTAMP.timestamp() + self._files,) * 2)
        return dataset.path(self.path)
