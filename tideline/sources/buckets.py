"""Parquet directories bucketed by one column, so joins on that column avoid shuffling them.

Spark stores bucketing metadata only in its catalog. Each directory here records its bucket count
in a marker and is registered as a temporary external table only to run a write or plan a read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline.sources import files

_BUCKET_MARKER_PREFIX = "_buckets-"


def write_bucketed(
    df: DataFrame, path: str, bucket_col: str, num_buckets: int, sort_col: str
) -> None:
    """Write `df` to a new directory with one file per bucket, sorted by `sort_col`."""
    spark = df.sparkSession
    with _temporary_table(spark) as table_name:
        writer = (
            df.repartition(num_buckets, bucket_col)
            .write.bucketBy(num_buckets, bucket_col)
            .sortBy(sort_col)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    files.make_folder(spark, f"{path}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def get_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the directory's bucket count, or None if it isn't bucketed."""
    markers = files.list_child_names(spark, path, f"{_BUCKET_MARKER_PREFIX}*")
    return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)) if markers else None


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`, exposing its bucketing to the planner."""
    with _temporary_table(spark) as table_name:
        location = files.sql_literal(files.qualify_path(spark, path))
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY (`{bucket_col}`) INTO {num_buckets} BUCKETS LOCATION {location}"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tideline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
