"""Spark session settings used by the library, and a session builder for the CLI."""

import re

from pyspark.sql import SparkSession

MAX_BYTES_PER_TRIGGER = "spark.tideline.maxBytesPerTrigger"
SMALL_INPUT_ROWS = "spark.tideline.smallInputRows"

# These settings don't affect results. They enable timestamp pruning on output tables, reduce
# planning overhead, and let Spark clean up unused checkpoints.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tideline") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. Defaults to 1 GiB per core."""
    default = f"{spark.sparkContext.defaultParallelism}g"
    return _parse_byte_size(spark.conf.get(MAX_BYTES_PER_TRIGGER, default))


def small_input_rows(spark: SparkSession) -> int:
    """Return the row count at or below which hot key detection is skipped."""
    return int(spark.conf.get(SMALL_INPUT_ROWS, "100000"))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
