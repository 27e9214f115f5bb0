"""Jobs on the bronze table backed by the `bronze_changes` change feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.cdc import CdcConfig
from tideline.operators.numbering import number_rows
from tideline.plans.bronze import audit, consumers, edits, state
from tideline.schemas import BRONZE_KEY
from tideline.sources.change_feed import (
    ChangeFeed,
    filter_change_types,
    filter_version_range,
)
from tideline.sources.datasets import BRONZE_CHANGES, OFFSET_DELETES, STORED_PROFILES
from tideline.sources.scratch import new_scratch_path
from tideline.sources.tables import MaterializedView, ParquetTable
from tideline.streaming.flows import run_flow


def bronze_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bronze rows after applying all updates and deletes, latest first."""
    live_df = state.live_rows(BRONZE_CHANGES.read(spark, data_dir))
    output_df = live_df.select(
        *BRONZE_KEY, "record_id", "topic", "record_ts", "value_str"
    )
    return number_rows(output_df, *state.latest_first_order()).rows


def newest_records_latency(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the latest bronze rows with their ingestion latency."""
    latest_df = state.get_latest_rows(BRONZE_CHANGES.read(spark, data_dir), limit)
    return latest_df.orderBy(*state.latest_first_order()).select(
        "topic",
        *schemas.RECORD_KEY,
        "value_str",
        "timestamp_type",
        "record_ts",
        "ingest_time",
        state.latency_ms().alias("latency_ms"),
    )


def average_ingest_latency(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the average ingestion latency of the latest bronze rows."""
    return state.get_latest_row_timestamps(
        BRONZE_CHANGES.read(spark, data_dir), limit
    ).agg(
        F.count("*").alias("row_count"),
        F.avg(state.latency_ms()).alias("avg_latency_ms"),
    )


def bronze_row_lifetimes(
    spark: SparkSession, data_dir: str, config: CdcConfig = state.VALIDITY_CDC_CONFIG
) -> DataFrame:
    """Return every state of each bronze row with the version range in which it was valid.

    `config` defines the keys, sequence columns, delete condition and excluded columns.
    """
    intervals = state.compute_validity_intervals(
        BRONZE_CHANGES.read(spark, data_dir), config
    )
    columns = (
        *config.keys,
        "from_version",
        "to_version",
        "closed_by",
        "record_id",
        "value_str",
    )
    return intervals.select(
        *[name for name in dict.fromkeys(columns) if name in intervals.columns]
    )


def change_feed_deletes_since(
    spark: SparkSession, data_dir: str, version: int = 11
) -> DataFrame:
    """Return the deletes committed at or after `version`."""
    recent_changes = filter_version_range(BRONZE_CHANGES.read(spark, data_dir), version)
    return audit.deleted_rows(recent_changes).select(
        "record_id",
        *BRONZE_KEY,
        "record_ts",
        "value_str",
        "commit_version",
        "commit_timestamp",
    )


def change_feed_bootstrap(
    spark: SparkSession, data_dir: str, root: str | None = None, version: int = 30
) -> DataFrame:
    """Bootstrap a consumer at `version` and return the snapshot and later changes it receives."""
    root = root or new_scratch_path(spark, "consumer")
    sink = ParquetTable(spark, f"{root}/received", consumers.DELIVERY_SCHEMA)
    bronze = _open_seeded_bronze(spark, data_dir, root)
    consumers.stream_from_snapshot(
        bronze, version, f"{root}/flows/received", sink.append
    )
    received_df = sink.read().withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES)
    return received_df.select(
        "is_snapshot",
        "change_type",
        "commit_version",
        "record_id",
        *BRONZE_KEY,
        "record_ts",
        "value_str",
    )


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's operation, change counts and resulting table row count."""
    return audit.describe_history(BRONZE_CHANGES.read(spark, data_dir))


def profile_commits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the change feed into a table of row counts per commit and change type."""
    root = root or new_scratch_path(spark, "commits")
    counts = audit.CommitCounts(spark, f"{root}/profile_commits")
    run_flow(
        BRONZE_CHANGES.stream(spark, data_dir),
        f"{root}/flows/profile_commits",
        counts.target,
    )
    return counts.read()


def deleted_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream deleted rows and their commit metadata from the change feed into an audit table."""
    return _collect_deletes(
        spark, data_dir, root or new_scratch_path(spark, "deletes")
    ).read()


def deleted_record_count(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh and return the materialized view of the deleted record count."""
    root = root or new_scratch_path(spark, "deletes")
    view = MaterializedView(spark, f"{root}/deleted_count", audit.DELETED_COUNT_SCHEMA)
    view.refresh(_collect_deletes(spark, data_dir, root).count())
    return view.read()


def random_offset_draw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sample ten offsets from the current profiles' offset range and store them for a delete."""
    root = root or new_scratch_path(spark, "draw")
    view = MaterializedView(spark, f"{root}/offset_draw", edits.OFFSET_SAMPLE_SCHEMA)
    view.refresh(edits.sample_offsets(STORED_PROFILES.read(spark, data_dir)))
    return view.read()


def bronze_delete_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that deleting the sampled offsets would remove (dry run)."""
    offsets = edits.SampledOffsets(OFFSET_DELETES.read(spark, data_dir))
    return offsets.live_rows(BRONZE_CHANGES.read(spark, data_dir))


def bronze_delete_by_offset(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Delete the sampled offsets and return every previously live row with a `deleted` flag."""
    bronze = _open_seeded_bronze(spark, data_dir, root)
    version = edits.delete_offsets(bronze, OFFSET_DELETES.read(spark, data_dir))
    is_deleted = F.col("_commit_version").eqNullSafe(version)
    return (
        state.get_latest_changes(bronze.read())
        .where(F.col("is_live") | is_deleted)
        .select(
            *BRONZE_KEY,
            "record_id",
            "record_ts",
            is_deleted.alias("deleted"),
            F.when(is_deleted, F.col("_commit_version")).alias("commit_version"),
        )
    )


def bronze_restore_version(
    spark: SparkSession, data_dir: str, root: str | None = None, version: int = 50
) -> DataFrame:
    """Restore the bronze table to `version` and return the net changes committed."""
    bronze = _open_seeded_bronze(spark, data_dir, root)
    restore_changes = bronze.read_commit(edits.restore_version(bronze, version))
    action = F.replace("_change_type", F.lit(schemas.UPDATE_POSTIMAGE), F.lit("update"))
    return filter_change_types(restore_changes, *state.ROW_CHANGES).select(
        *BRONZE_KEY, action.alias("action"), "record_id", "value_str"
    )


def _open_seeded_bronze(
    spark: SparkSession, data_dir: str, root: str | None
) -> ChangeFeed:
    root = root or new_scratch_path(spark, "bronze")
    return ChangeFeed(spark, f"{root}/profiles_bronze", BRONZE_CHANGES.path(data_dir))


def _collect_deletes(
    spark: SparkSession, data_dir: str, root: str
) -> audit.DeletedRecords:
    audit_table = audit.DeletedRecords(spark, f"{root}/deleted_records")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    run_flow(feed, f"{root}/flows/deleted_records", audit_table.target)
    return audit_table
