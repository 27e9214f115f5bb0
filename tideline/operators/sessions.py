"""Gap-based sessionization, using spans that late-arriving events can be merged into."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.times import get_period_index, to_micros


def to_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into spans (`first_ts`, `last_ts`, `record_count`), one per key and period.

    Each period is `gap` long, so its events always belong to the same session. The number of spans
    per key is bounded by the time range, regardless of how many events the key has.
    """
    return (
        events.groupBy(
            *keys, get_period_index(time_col, to_micros(gap)).alias("_period")
        )
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            F.count("*").alias("record_count"),
        )
        .drop("_period")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart into sessions.

    Sessions have the same schema as spans, so they can be merged again.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.unix_micros("first_ts") - F.unix_micros(
        max_previous_end
    ) > to_micros(gap)
    session_id = F.count_if("_after_pause").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("_after_pause", exceeds_gap)
        .withColumn("_run", session_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("_run")
    )
