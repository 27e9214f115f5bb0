"""Jobs that run on the `stored_history` dataset in a data directory."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.functions.text import decode_utf8
from tideline.operators.skew import repartition_scan
from tideline.plans.history import audits, maintenance, validity
from tideline.plans.history.evolution import EvolvingHistory, NewColumn
from tideline.plans.profiles.changes import flat_profile_columns
from tideline.schemas import VERSION_END, VERSION_KEY, VERSION_START
from tideline.sources.change_feed import ChangeFeed
from tideline.sources.datasets import (
    BRONZE_CHANGES,
    STORED_HISTORY,
    STORED_PROFILES,
    TOPIC_RECORDS,
)
from tideline.sources.scratch import new_scratch_path
from tideline.sources.tables import MaterializedView, ParquetTable
from tideline.sources.topics import LOGINS_TOPIC, filter_topic

SNAPSHOT_TIME = datetime(2025, 1, 31, tzinfo=timezone.utc)

# Payload fields that producers added after the history schema was defined.
NEW_PAYLOAD_COLUMNS = (
    NewColumn("theme", "preferences.theme"),
    NewColumn("referrer_id", "referrer.user_id"),
    NewColumn("tags", "tags", is_list=True),
)


def history_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of all profiles."""
    history = STORED_HISTORY.read(spark, data_dir).drop("source", "end_commit_ts")
    return validity.get_versions_as_of(history, as_of).select(
        *flat_profile_columns(), "start_ts"
    )


def logins_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each login with the user's subscription level and language at login time."""
    logins = filter_topic(TOPIC_RECORDS.read(spark, data_dir), LOGINS_TOPIC).select(
        *schemas.RECORD_KEY,
        decode_utf8("record_key").alias("user_id"),
        F.col("record_ts").alias("login_ts"),
    )
    history = STORED_HISTORY.read(spark, data_dir).select(
        *VERSION_KEY, "end_ts", "subscription_level", "preferences.language"
    )
    version_cols = (*VERSION_START, "subscription_level", "language")
    return validity.with_valid_version(logins, "login_ts", history).select(
        *logins.columns, *[f"version.{name}" for name in version_cols]
    )


def daily_subscription_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users on each subscription level at the start of each day."""
    return validity.count_daily_users(
        STORED_HISTORY.read(spark, data_dir), "subscription_level"
    )


def history_versions_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions created by each commit, identified by its commit timestamp."""
    history = STORED_HISTORY.read(spark, data_dir)
    query = "FROM {history} |> AGGREGATE count(*) AS rcrd_cnt GROUP BY start_commit_ts"
    return spark.sql(query, history=history)


def history_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    columns: Sequence[NewColumn] = NEW_PAYLOAD_COLUMNS,
    switch_version: int = 70,
) -> DataFrame:
    """Add new payload fields to a live history table and return their values for each version.

    Versions up to `switch_version` are backfilled from bronze, so no full refresh is needed.
    """
    root = root or new_scratch_path(spark, "evolution")
    history = EvolvingHistory(spark, f"{root}/profiles_scd2", columns, switch_version)
    history.follow(
        ChangeFeed(spark, f"{root}/profiles_bronze", BRONZE_CHANGES.path(data_dir))
    )
    return history.read().select(
        *schemas.VERSION_KEY, *[c.name for c in columns], "backfilled"
    )


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level profile changes with their timestamps and old and new values."""
    return audits.find_field_changes(STORED_HISTORY.read(spark, data_dir))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate versions, inverted or overlapping validity periods, and gaps."""
    return audits.find_integrity_violations(STORED_HISTORY.read(spark, data_dir))


def profiles_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each user's current profile against the open versions in the history."""
    history = STORED_HISTORY.read(spark, data_dir)
    profiles = STORED_PROFILES.read(spark, data_dir)
    return audits.compare_with_profiles(history, profiles)


def history_merge_late_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored history, closing and splitting affected versions."""
    root = root or new_scratch_path(spark, "merge")
    history_path = STORED_HISTORY.path(data_dir)
    history = ParquetTable(
        spark, f"{root}/stored_history", schemas.HISTORY, history_path
    )
    existing_keys = (
        history.read()
        .select(*VERSION_KEY)
        .distinct()
        .withColumn("origin", F.lit("stored"))
    )
    maintenance.merge_changes(
        history, repartition_scan(BRONZE_CHANGES.read(spark, data_dir))
    )
    merged = (
        history.read()
        .join(existing_keys, list(VERSION_KEY), "left")
        .fillna({"origin": "feed"})
    )
    return merged.select(*VERSION_KEY, *VERSION_END, "origin", "source.record_offset")


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tracked_cols: Sequence[str] = maintenance.TRACKED_COLUMNS,
) -> DataFrame:
    """Write a compacted history in which only changes to tracked columns create a version."""
    root = root or new_scratch_path(spark, "compaction")
    schema = StructType([*schemas.HISTORY]).add("merged_versions", "long")
    compacted = MaterializedView(spark, f"{root}/compact_history", schema)
    compacted.refresh(
        maintenance.compact_versions(STORED_HISTORY.read(spark, data_dir), tracked_cols)
    )
    return compacted.read().select(
        *VERSION_KEY,
        *VERSION_END,
        "merged_versions",
        "last_login",
        "email",
        "preferences.language",
        "subscription_level",
    )
