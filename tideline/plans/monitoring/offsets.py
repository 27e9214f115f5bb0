"""Offset-based checks for gaps, consumer lag, out-of-order records and duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.columns import is_true
from tideline.functions.times import to_micros
from tideline.operators.skew import LookupTable
from tideline.operators.timeline import Timeline, running_max
from tideline.schemas import RECORD_KEY
from tideline.sources.change_feed import filter_change_types
from tideline.sources.scratch import materialize

# Maps each column of the out-of-order report to the lag a record must exceed to be counted.
LAG_THRESHOLDS = {
    "out_of_order": timedelta(0),
    "over_a_minute": timedelta(minutes=1),
    "over_an_hour": timedelta(hours=1),
    "over_a_day": timedelta(days=1),
}


def find_gaps(feed: DataFrame) -> DataFrame:
    """Find the missing offset ranges between inserted offsets in each partition."""
    inserts = filter_change_types(feed, schemas.INSERT).select(*RECORD_KEY, "record_ts")
    return (
        Timeline.of(inserts, ["topic_partition"], ["record_offset"])
        .collapse(F.min("record_ts").alias("record_ts"))
        .with_previous("before", "record_offset", "record_ts")
        .rows.selectExpr(
            "topic_partition",
            "before.record_offset + 1 AS first_missing",
            "record_offset - 1 AS last_missing",
            "record_offset - 1 - before.record_offset AS missing_count",
            "before.record_ts AS ts_before",
            "record_ts AS ts_after",
        )
        .where("missing_count > 0")
    )


def measure_lag(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure bronze's consumer lag per partition, including offsets that expired unread."""
    offset = F.col("record_offset")
    inserts = filter_change_types(feed, schemas.INSERT).groupBy("topic_partition")
    landed = LookupTable(
        inserts.agg(F.max(offset).alias("landed_offset")), ["topic_partition"]
    )
    is_pending = ~is_true(offset <= F.col("landed_offset"))
    partition_stats = (
        landed.join_to(records.select(*RECORD_KEY, "record_ts"), "left")
        .groupBy("topic_partition")
        .agg(
            F.min(offset).alias("earliest_offset"),
            F.max(offset).alias("latest_offset"),
            F.count_distinct(F.when(is_pending, offset)).alias("pending_records"),
            F.min(F.when(is_pending, F.col("record_ts"))).alias("oldest_pending_ts"),
        )
    )
    return partition_stats.join(landed.rows, "topic_partition", "full").selectExpr(
        "topic_partition",
        "earliest_offset",
        "latest_offset",
        "landed_offset",
        "coalesce(pending_records, 0) AS pending_records",
        "oldest_pending_ts",
        "greatest(earliest_offset - landed_offset - 1, 0) AS expired_offsets",
    )


def measure_out_of_order(records: DataFrame) -> DataFrame:
    """Count records per partition by their lag behind the maximum event time at lower offsets.

    A consumer of the partition could drop records whose lag exceeds its watermark delay.
    """
    keys = ["topic", "topic_partition"]
    event_times = records.select(
        *keys, "record_offset", F.unix_micros("record_ts").alias("time")
    )
    lag = F.expr("greatest(latest - time, 0)")
    return (
        Timeline.of(event_times, keys, ["record_offset"])
        .distinct()
        .look_back(latest=running_max(F.col("time")))
        .rows.groupBy(*keys)
        .agg(
            F.count("*").alias("record_count"),
            *[
                F.count_if(lag > to_micros(limit)).alias(name)
                for name, limit in LAG_THRESHOLDS.items()
            ],
            F.call_function("div", F.max(lag), F.lit(1000)).alias("max_behind_ms"),
        )
    )


def find_retry_duplicates(records: DataFrame) -> DataFrame:
    """Find records that duplicate the key, value and timestamp of another in the same topic.

    The record with the lowest (partition, offset) is the original. Messages are compared by
    SHA-256 to avoid shuffling payloads. The hash includes the key and value lengths to distinguish
    null from empty and to make the key boundary unambiguous.
    """
    content_cols = ["record_key", "record_value"]
    content = F.concat_ws(
        ":",
        F.unix_micros("record_ts").cast("string"),
        *[
            F.coalesce(F.octet_length(name), F.lit(-1)).cast("string")
            for name in content_cols
        ],
        *[F.col(name).cast("string") for name in content_cols],
    )
    message_hash = F.unhex(F.sha2(content, 256)).alias("message")
    messages = materialize(
        records.select("topic", *RECORD_KEY, message_hash).distinct()
    )
    position = F.struct(*RECORD_KEY)
    duplicates = (
        messages.groupBy("topic", "message")
        .agg(F.min(position).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        LookupTable(duplicates, ["topic", "message"])
        .join_to(messages)
        .where(position != F.col("original"))
        .selectExpr(
            "topic",
            *RECORD_KEY,
            "original.topic_partition AS original_partition",
            "original.record_offset AS original_offset",
            "copies",
        )
    )
