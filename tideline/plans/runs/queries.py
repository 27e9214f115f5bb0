"""End-to-end lakehouse runs over a data directory, each returning a report on its tables."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import cdc
from tideline.operators.grouping import union_by_name
from tideline.operators.numbering import with_running_total
from tideline.plans.bronze.edits import delete_offsets
from tideline.plans.profiles.changes import with_payload_fields
from tideline.plans.runs.lakehouse import Lakehouse, DerivedTables
from tideline.schemas import DELETE, INSERT, UPDATE_POSTIMAGE
from tideline.sources.datasets import (
    BRONZE_CHANGES,
    OFFSET_DELETES,
    SINK_RECORDS,
    TOPIC_RECORDS,
)
from tideline.sources.scratch import new_scratch_path
from tideline.sources.topics import Replay


def daily_triggered_update(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest new topic records, update all tables, and return a per-user summary."""
    lakehouse = _open_lakehouse(
        spark, root, existing_feed=BRONZE_CHANGES.path(data_dir)
    )
    tables = lakehouse.update(Replay(TOPIC_RECORDS.path(data_dir)))
    return (
        union_by_name(
            tables.history.linked_events().select("user_id", cdc.OPERATION),
            tables.profiles.read().select("user_id", "source.record_ts"),
            _flag_keys(tables.quarantine.read(), "is_held"),
        )
        .groupBy("user_id")
        .agg(
            F.max("record_ts").alias("profile_ts"),
            F.count_if(cdc.is_operation(cdc.UPSERT)).alias("version_count"),
            F.count("is_held").alias("quarantined_count"),
            F.count(cdc.OPERATION).alias("changes"),
        )
        .where("changes > 0")
        .drop("changes")
    )


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild all tables from the sink, and report which tables each sink record reached."""
    lakehouse = _open_lakehouse(spark, root, existing_sink=SINK_RECORDS.path(data_dir))
    tables = lakehouse.full_refresh(Replay(TOPIC_RECORDS.path(data_dir)))
    return (
        union_by_name(
            _flag_keys(tables.sink.read(), "in_sink", "record_id"),
            _flag_keys(tables.bronze.read(), "in_bronze", "record_id"),
            _flag_keys(
                tables.profiles.live_events(), "is_profile", f"{cdc.TIE}.record_id"
            ),
        )
        .groupBy("record_id")
        .agg(
            F.count("in_sink").alias("sink_copies"),
            *map(_any_flagged, ["in_bronze", "is_profile"]),
        )
    )


def delete_propagation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update all tables, delete the sampled offsets, update again, and report the impact per user."""
    tables = _open_lakehouse(
        spark, root, existing_feed=BRONZE_CHANGES.path(data_dir)
    ).tables()
    tables.propagate()
    before = _get_user_presence(tables, "before")
    version = delete_offsets(tables.bronze, OFFSET_DELETES.read(spark, data_dir))
    tables.propagate()

    deleted = tables.deleted.read().where(F.col("commit_version") == version)
    deleted = _flag_keys(
        with_payload_fields(deleted, "user_id").where("user_id IS NOT NULL"),
        "is_deleted",
    )
    flags = ["profile_before", "profile_after", "open_before", "open_after"]
    return (
        union_by_name(deleted, before, _get_user_presence(tables, "after"))
        .groupBy("user_id")
        .agg(F.count("is_deleted").alias("deleted_rows"), *map(_any_flagged, flags))
        .where("deleted_rows > 0")
    )


def silver_commit_effects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update all tables, and count the changes per commit in the profiles and history feeds."""
    tables = _open_lakehouse(
        spark, root, existing_feed=BRONZE_CHANGES.path(data_dir)
    ).tables()
    tables.propagate()
    commits = tables.commits.read().select("commit_version")
    feeds = {
        "profiles": tables.profiles.read_feed(),
        "profiles_scd2": tables.history.read_feed(),
    }
    return union_by_name(
        *(
            _summarize_commit_changes(name, feed, commits)
            for name, feed in feeds.items()
        )
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    file_format: str = "parquet",
    namespace: str | None = None,
    sink_namespace: str | None = None,
) -> DataFrame:
    """Update all tables, publish the sink, profiles and history to the catalog, and summarize them.

    The default namespaces are derived from a hash of `root` to avoid collisions between runs.
    """
    lakehouse = _open_lakehouse(
        spark, root, existing_feed=BRONZE_CHANGES.path(data_dir)
    )
    lakehouse.tables().propagate()
    namespace = (
        namespace
        or f"tideline_{hashlib.sha256(lakehouse.root.encode()).hexdigest()[:12]}"
    )
    names = lakehouse.publish(
        namespace, sink_namespace or f"{namespace}_sinks", file_format
    )
    return union_by_name(
        *(
            _summarize_partitions(table, spark.table(name))
            for table, name in names.items()
        )
    )


def _summarize_commit_changes(
    table_name: str, feed: DataFrame, commits: DataFrame
) -> DataFrame:
    change_types = {"inserted": INSERT, "updated": UPDATE_POSTIMAGE, "deleted": DELETE}
    counts = (
        union_by_name(
            commits,
            feed.selectExpr("_commit_version AS commit_version", "_change_type"),
        )
        .groupBy(F.lit(table_name).alias("table_name"), "commit_version")
        .agg(
            *[
                F.count_if(F.col("_change_type") == value).alias(c)
                for c, value in change_types.items()
            ]
        )
    )
    row_count_delta = F.col("inserted") - F.col("deleted")
    return with_running_total(
        counts, "table_rows", row_count_delta, F.asc("commit_version")
    )


def _summarize_partitions(table_name: str, df: DataFrame) -> DataFrame:
    records = df.select("source.*") if "source" in df.columns else df
    return records.groupBy(
        F.lit(table_name).alias("table_name"), "topic_partition"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_offset").alias("offset_count"),
        F.max("record_ts").alias("newest_ts"),
    )


def _open_lakehouse(spark: SparkSession, root: str | None, **options) -> Lakehouse:
    root = root or new_scratch_path(spark, "lakehouse")
    return Lakehouse(spark, f"{root}/tables", f"{root}/sinks", **options)


def _get_user_presence(tables: DerivedTables, suffix: str) -> DataFrame:
    return union_by_name(
        _flag_keys(tables.profiles.read(), f"profile_{suffix}"),
        _flag_keys(tables.history.read().where("end_ts IS NULL"), f"open_{suffix}"),
    )


def _flag_keys(df: DataFrame, mark: str, key_col: str = "user_id") -> DataFrame:
    return df.select(key_col, F.lit(True).alias(mark))


def _any_flagged(mark: str) -> Column:
    return (F.count(mark) > 0).alias(mark)
