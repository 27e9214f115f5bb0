"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.times import utc_date
from tideline.plans.bronze.state import latency_ms
from tideline.plans.profiles.changes import with_payload_fields
from tideline.sources.change_feed import filter_change_types

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# There are few topics, so partial sketches are first merged in this many groups per topic.
_MERGE_GROUPS = 256


def estimate_distinct_users(feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct users for each day with messages.

    The window estimate merges daily sketches, so each row is read only once.
    """
    inserts = with_payload_fields(
        filter_change_types(feed, schemas.INSERT), "user_id"
    ).where("user_id IS NOT NULL")
    # Hash the id because the sketch ignores empty strings.
    daily_sketches = inserts.groupBy(utc_date("record_ts").alias("seen_on")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _REGISTER_BITS).alias("users"),
    )
    is_same_day = F.col("seen_on") == F.col("day")
    window_ends = F.sequence("seen_on", F.date_add("seen_on", window_days - 1))
    return (
        daily_sketches.withColumn("day", F.explode(window_ends))
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "day_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("week_users"),
        )
        .where("row_count IS NOT NULL")
    )


def estimate_latency_percentiles(feed: DataFrame) -> DataFrame:
    """Compute exact min and max latency and approximate percentiles per ingestion day."""
    percentiles = F.percentile_approx(
        "latency", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return (
        filter_change_types(feed, schemas.INSERT)
        .withColumn("latency", latency_ms())
        .groupBy(utc_date("ingest_time").alias("ingest_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("latency").alias("min_ms"),
            F.max("latency").alias("max_ms"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least `min_share` of their topic's keyed rows.

    Keys below half of `min_share` are never returned. A frequent-items sketch with m counters has
    an error of at most 3.5 / m of the rows. It is sized for an error of `min_share` / 4, and keys
    are reported when their estimate reaches 0.75 * `min_share`.
    """
    num_counters = math.ceil(4 * 3.5 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(hex(record_key), {num_counters})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})")
    top_keys = F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")
    return (
        records.where("record_key IS NOT NULL")
        .select(
            "topic",
            "record_key",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("topic", "group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("topic")
        .agg(F.sum("rows").alias("keyed_rows"), merged_sketch.alias("sketch"))
        .select(
            "topic", "keyed_rows", F.inline(top_keys).alias("key", "estimated_rows")
        )
        .where(F.col("estimated_rows") >= F.col("keyed_rows") * (0.75 * min_share))
        .select(
            "topic", F.unhex("key").alias("record_key"), "estimated_rows", "keyed_rows"
        )
    )
