"""Reconstruct the current or historical state of a bronze table from its change feed."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas, settings
from tideline.functions.columns import collect_as_literals
from tideline.operators import cdc
from tideline.operators.skew import LookupTable
from tideline.sources.change_feed import filter_change_types
from tideline.sources.scratch import materialize

# Change types that upsert or delete a row, in the order they are applied within a commit.
ROW_CHANGES = (schemas.INSERT, schemas.UPDATE_POSTIMAGE, schemas.DELETE)

# 'insert' sorts lexicographically before 'update_postimage'; deletes sort last under any config.
VALIDITY_CDC_CONFIG = cdc.CdcConfig(
    keys=schemas.BRONZE_KEY,
    sequence_by=["_commit_version"],
    tie_break=["_change_type"],
    delete_when=f"_change_type = '{schemas.DELETE}'",
    except_columns=schemas.COMMIT.names,
)

# Number of recent changes to fetch per requested row on each successive attempt.
_OVERFETCH_FACTORS = (4, 64)


def change_order() -> Column:
    """Return a numeric sort key that orders changes by commit version, then by `ROW_CHANGES`."""
    rank = F.array_position(F.lit(list(ROW_CHANGES)), F.col("_change_type"))
    return F.col("_commit_version") * len(ROW_CHANGES) + rank


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each bronze key, with `is_live` set to false for deleted rows.

    Each column is aggregated separately, so columns the caller drops are never read or shuffled.
    """
    changes = filter_change_types(feed, *ROW_CHANGES).withColumn(
        "is_live", F.col("_change_type") != schemas.DELETE
    )
    value_columns = [name for name in changes.columns if name not in schemas.BRONZE_KEY]
    # Spark sorts fastest when the first key has high cardinality.
    return (
        changes.withColumn("_order", change_order())
        .groupBy("record_offset", "topic_partition", "ingest_time")
        .agg(*[F.max_by(name, "_order").alias(name) for name in value_columns])
    )


def live_rows(feed: DataFrame) -> DataFrame:
    """Return the bronze table snapshot after applying all changes in `feed`."""
    return get_latest_changes(feed).where("is_live").select(*schemas.BRONZE.names)


def latest_first_order() -> list[Column]:
    """Return a total ordering of bronze rows: descending by record timestamp, then by key."""
    return [F.desc(name) for name in ("record_ts", *schemas.BRONZE_KEY)]


def get_latest_rows(feed: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` live rows with the latest record timestamps.

    Rows are selected using only keys and timestamps. Payloads are then read only from files recent
    enough to contain those rows.
    """
    latest_keys = LookupTable(
        get_latest_row_timestamps(feed, limit), schemas.BRONZE_KEY
    )
    (min_ts,) = collect_as_literals(latest_keys.rows.agg(F.min("record_ts")))
    return live_rows(
        latest_keys.join_to(feed.where(F.col("record_ts") >= min_ts), "left_semi")
    )


def get_latest_row_timestamps(feed: DataFrame, limit: int) -> DataFrame:
    """Return the key and record timestamp of each row selected by `get_latest_rows`.

    For a large feed, only the keys of the most recent changes are aggregated. If too many of those
    rows have been deleted, the search is retried with a longer lookback.
    """
    keys = list(schemas.BRONZE_KEY)

    def select_latest(changes: DataFrame, is_in_range: Column) -> DataFrame:
        timestamps = live_rows(changes).where(is_in_range).select(*keys, "record_ts")
        return timestamps.orderBy(*latest_first_order()).limit(limit)

    if feed.count() > settings.small_input_rows(feed.sparkSession):
        for factor in _OVERFETCH_FACTORS:
            recent_df = (
                feed.select("record_ts")
                .orderBy(F.desc("record_ts"))
                .limit(factor * limit)
            )
            is_recent = (
                F.col("record_ts")
                >= collect_as_literals(recent_df.agg(F.min("record_ts")))[0]
            )
            candidate_keys = LookupTable(
                feed.where(is_recent).select(*keys).distinct(), keys
            )
            latest_df = materialize(
                select_latest(candidate_keys.join_to(feed, "left_semi"), is_recent)
            )
            if latest_df.count() == limit:
                return latest_df
    return select_latest(feed, F.lit(True))


def latency_ms() -> Column:
    """Return ingestion latency in milliseconds; can be negative if a producer's clock is ahead."""
    return F.unix_millis("ingest_time") - F.unix_millis("record_ts")


def compute_validity_intervals(
    feed: DataFrame, config: cdc.CdcConfig = VALIDITY_CDC_CONFIG
) -> DataFrame:
    """Return every state of each key with its validity interval [`from_version`, `to_version`).

    The bounds are values of the configured sequence column, or structs if there are several.
    `closed_by` is the type of the change that closed the interval.
    """
    event_config = replace(
        config, tie_break=[*config.tie_break, "_change_type AS closed_by"]
    )
    events = cdc.to_events(filter_change_types(feed, *ROW_CHANGES), event_config)
    # A bronze row has few distinct changes per commit; coarser keys can have arbitrarily many.
    linked = cdc.link_events(
        events, config.keys, not set(schemas.BRONZE_KEY) <= set(config.keys)
    )
    versions = cdc.to_scd2_rows(
        linked.withColumn("closed_by", F.col(cdc.NEXT_TIE)["closed_by"])
    )
    field_suffix = f".`{config.sequence_by[0]}`" if len(config.sequence_by) == 1 else ""
    bounds = {
        "from_version": F.col(f"start_at{field_suffix}"),
        "to_version": F.col(f"end_at{field_suffix}"),
    }
    return versions.withColumns(bounds).drop("start_at", "end_at")
