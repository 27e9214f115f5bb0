"""Point-in-time queries on the profile history.

At any timestamp, a user's valid version is the most recently started one, unless it has ended.
There is no fallback to an older version that was left open, so overlaps in a manually edited
history never produce two profiles for one user.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import is_true
from tideline.functions.times import next_utc_midnight, utc_date
from tideline.operators.asof import asof_join
from tideline.operators.grouping import last_per_key
from tideline.operators.skew import LookupTable
from tideline.schemas import VERSION_START


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version that was valid at `as_of` for each user."""
    latest_versions = last_per_key(
        history.where(F.col("start_ts") <= as_of), ["user_id"], VERSION_START
    )
    return latest_versions.where(~is_true(F.col("end_ts") <= as_of))


def with_valid_version(
    facts: DataFrame, time_col: str, history: DataFrame
) -> DataFrame:
    """Add the user's `version` as of `time_col` to each distinct fact; null if none was valid."""
    joined = asof_join(
        facts, history, ["user_id"], time_col, VERSION_START, name="version"
    )
    has_ended = is_true(F.col("version.end_ts") <= F.col(time_col))
    return joined.withColumn("version", F.when(~has_ended, F.col("version")))


def count_daily_users(history: DataFrame, attribute: str) -> DataFrame:
    """Count users by `attribute` at 00:00 UTC on each day that has a commit.

    To avoid exploding versions by day, each emits +1 on its first day and -1 after its last,
    and a running sum of these deltas gives the counts. Every window partition is first reduced
    to one row per day, so its size is bounded by the date range even for high-volume users.
    """
    versions = history.select(
        "user_id",
        *VERSION_START,
        attribute,
        next_utc_midnight("start_ts").alias("first_day"),
        next_utc_midnight("end_ts").alias("end_day"),
    )
    next_first_day = F.lead("first_day").over(
        Window.partitionBy("user_id").orderBy("first_day")
    )
    validity_periods = (
        last_per_key(versions, ["user_id", "first_day"], VERSION_START)
        .withColumn("end_day", F.least("end_day", next_first_day))
        .where("end_day IS NULL OR end_day > first_day")
    )
    day_window = Window.partitionBy(attribute).orderBy("day")
    count_intervals = (
        validity_periods.selectExpr(
            f"`{attribute}`", "stack(2, first_day, 1, end_day, -1) AS (day, step)"
        )
        .where("day IS NOT NULL")
        .groupBy(attribute, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("user_count", F.sum("step").over(day_window))
        .withColumn("last_day", F.lead("day").over(day_window) - 1)
        .where("user_count > 0")
    )

    commit_days = LookupTable(
        history.select(utc_date("start_commit_ts").alias("day")).distinct(), ["day"]
    )
    day_bounds = commit_days.rows.agg(F.min("day"), F.max("day")).first()
    min_day, max_day = (F.lit(day).cast("date") for day in day_bounds)
    start = F.greatest("day", min_day)
    end = F.least("last_day", max_day)
    daily_counts = count_intervals.where(start <= end).withColumn(
        "day", F.explode(F.sequence(start, end))
    )
    return commit_days.join_to(daily_counts, "left_semi").select(
        "day", attribute, "user_count"
    )
