"""Audit and purge the archive sink, and recover missing records from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.identity import hash_columns, record_id
from tideline.operators.grouping import first_per_key
from tideline.operators.skew import LookupTable
from tideline.sources.change_feed import ChangeFeed, filter_change_types
from tideline.sources.tables import ParquetTable


def audit_record_ids(sink_df: DataFrame) -> DataFrame:
    """Return the expected record ID and a full-row hash for each distinct sink row.

    A record with an incorrect ID is missed by deduplication and would be reloaded twice.
    Rows are hashed first to avoid shuffling payloads.
    """
    hashed = sink_df.select(
        "record_id",
        "ingest_time",
        record_id().alias("expected_id"),
        hash_columns(schemas.BRONZE).alias("row_hash"),
    )
    id_matches = (F.col("record_id") == F.col("expected_id")).alias("id_matches")
    return hashed.distinct().select(
        "record_id", "ingest_time", "expected_id", id_matches, "row_hash"
    )


def find_unrestored_deletes(feed: DataFrame) -> DataFrame:
    """Return the keys of records deleted from bronze and not reinserted by a later commit."""
    delete_version = F.when(
        F.col("_change_type") == schemas.DELETE, F.col("_commit_version")
    )
    return (
        filter_change_types(feed, schemas.INSERT, schemas.DELETE)
        .groupBy(*schemas.RECORD_KEY)
        .agg(
            F.max(delete_version).alias("deleted"),
            F.max("_commit_version").alias("last"),
        )
        .where("deleted = last")
        .select(*schemas.RECORD_KEY)
    )


def purge_sink(sink: ParquetTable, feed: DataFrame) -> None:
    """Deduplicate the sink, keeping the earliest rows, and drop records deleted from bronze.

    The single shuffle on the record key also compacts the data into a few large files, which
    atomically replace the old ones. A concurrent append fails the purge rather than losing rows.
    """

    def purge_records(df: DataFrame) -> DataFrame:
        deduplicated = first_per_key(
            df, schemas.RECORD_KEY, ["ingest_time", "record_id"]
        )
        return deduplicated.join(
            find_unrestored_deletes(feed), list(schemas.RECORD_KEY), "left_anti"
        )

    sink.rewrite("purge", purge_records)


def repair_gaps(bronze: ChangeFeed, sink_df: DataFrame) -> int | None:
    """Backfill offset gaps in bronze with archived records, in a single commit.

    Unlike a full refresh, this does not restore deleted records or rebuild tables. Only missing
    payloads are shuffled. Returns the commit version, or None if there is nothing to recover.
    """
    key_cols = list(schemas.RECORD_KEY)

    def build_inserts(feed: DataFrame) -> DataFrame:
        ingested_keys = filter_change_types(feed, schemas.INSERT).select(*key_cols)
        bounds = F.min("record_offset").alias("low"), F.max("record_offset").alias(
            "high"
        )
        offset_ranges = LookupTable(
            ingested_keys.groupBy("topic_partition").agg(*bounds), ["topic_partition"]
        )
        in_range = offset_ranges.join_to(sink_df.select(*key_cols)).where(
            "record_offset BETWEEN low AND high"
        )
        missing_keys = LookupTable(
            in_range.select(*key_cols)
            .distinct()
            .join(ingested_keys.distinct(), key_cols, "anti"),
            key_cols,
        )
        missing_records = missing_keys.join_to(sink_df, "left_semi")
        deduplicated = first_per_key(
            missing_records, key_cols, ["ingest_time", "record_id"]
        )
        return deduplicated.withColumn("_change_type", F.lit(schemas.INSERT))

    return bronze.edit("repair", build_inserts)
