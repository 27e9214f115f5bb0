"""Batch and streaming readers for existing Parquet datasets with declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline import schemas, settings
from tideline.sources import files

# By default, a file stream ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT = "36500d"


def read_stream_glob(
    spark: SparkSession, pattern: str, schema: StructType, single_batch: bool = False
) -> DataFrame:
    """Stream existing and future Parquet files and directories that match a glob pattern.

    Micro-batches are capped at the session's max bytes per trigger. With `single_batch`, all new
    files are read in one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    if not single_batch:
        reader = reader.option(
            "maxBytesPerTrigger", settings.max_bytes_per_trigger(spark)
        )
    return reader.parquet(pattern)


def read_stream_path(
    spark: SparkSession, path: str, schema: StructType, single_batch: bool = False
) -> DataFrame:
    """Stream a Parquet directory or file. Uses a glob, which Spark requires for a single file."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    parent, slash, name = path.rstrip("/").rpartition("/")
    return read_stream_glob(spark, f"{parent}{slash}{{{name}}}", schema, single_batch)


@dataclass(frozen=True)
class Dataset:
    """A table stored in a data directory as `<name>.parquet`, either a file or a directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a file stream."""
        return read_stream_path(spark, self.path(data_dir), self.schema)


TOPIC_RECORDS = Dataset("topic_records", schemas.RECORD)
BRONZE_CHANGES = Dataset("bronze_changes", schemas.CHANGE_FEED)
SINK_RECORDS = Dataset("sink_records", schemas.BRONZE)
STORED_PROFILES = Dataset("stored_profiles", schemas.PROFILE)
STORED_HISTORY = Dataset("stored_history", schemas.HISTORY)
OFFSET_DELETES = Dataset("offset_deletes", schemas.OFFSET_DELETES)
ERASURE_REQUESTS = Dataset("erasure_requests", schemas.ERASURE_REQUESTS)

DATASETS = (
    TOPIC_RECORDS,
    BRONZE_CHANGES,
    SINK_RECORDS,
    STORED_PROFILES,
    STORED_HISTORY,
    OFFSET_DELETES,
    ERASURE_REQUESTS,
)
