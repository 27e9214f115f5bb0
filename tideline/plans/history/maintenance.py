"""History table maintenance: merge changes and compact consecutive unchanged versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.columns import is_true
from tideline.operators import cdc
from tideline.operators.grouping import union_by_name
from tideline.operators.timeline import Timeline, nearest_non_null
from tideline.plans.history.periods import (
    end_at,
    start_at,
    user_timeline,
    with_validity_period,
)
from tideline.plans.profiles.changes import (
    HISTORY_CDC_CONFIG,
    history_changes,
    parse_changes,
)
from tideline.sources.scratch import materialize
from tideline.sources.tables import ParquetTable

# All profile attributes except login time and lineage, which change with every message.
TRACKED_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "registration_date",
    "subscription_level",
    "preferences.language",
    "preferences.notifications",
)

_VALUE_COLUMNS = [name for name in schemas.PROFILE.names if name != "user_id"]

# Version boundary types. For the same user and sequence value, the highest takes precedence.
_STORED_END, _CHANGE, _STORED_START = range(3)


def merge_changes(history: ParquetTable, feed: DataFrame) -> None:
    """Atomically merge a change feed into a plain Parquet history table."""
    history.rewrite("merge", lambda stored: merged_versions(stored, feed))


def merged_versions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored versions merged with the feed's changes, however late they arrive.

    A change closes the stored version it falls within. A new version ends at the user's next
    boundary, which can be a stored version's end, since that is the only record of a past delete.
    A change at the start of a stored version has already been merged and is skipped.
    """
    events = materialize(
        cdc.to_events(history_changes(parse_changes(feed)), HISTORY_CDC_CONFIG)
    )

    def to_boundaries(
        df: DataFrame, sequence: Column, kind: int, *extra_cols: Column | str
    ) -> DataFrame:
        return df.select(
            "user_id", sequence.alias("at"), F.lit(kind).alias("kind"), *extra_cols
        )

    boundaries = union_by_name(
        to_boundaries(
            events,
            F.col(cdc.SEQUENCE),
            _CHANGE,
            cdc.TIE,
            cdc.OPERATION,
            *_VALUE_COLUMNS
        ),
        to_boundaries(
            history,
            start_at(),
            _STORED_START,
            end_at().alias("stored_end"),
            *_VALUE_COLUMNS
        ),
        to_boundaries(history.where("end_ts IS NOT NULL"), end_at(), _STORED_END),
    )
    sequence, kind = F.col("at"), F.col("kind")
    with_next_boundary = (
        Timeline.of(boundaries, ["user_id"], ["at"])
        .distinct("kind", cdc.TIE)
        .look_ahead(
            next_point=nearest_non_null(sequence),
            next_change=nearest_non_null(F.when(kind == _CHANGE, sequence)),
        )
        .rows
    )
    is_stored = kind == _STORED_START
    end = F.when(is_stored, F.least("stored_end", "next_change")).otherwise(
        F.col("next_point")
    )
    versions = with_next_boundary.where(is_stored | cdc.is_operation(cdc.UPSERT))
    return with_validity_period(versions, sequence, end).select(*schemas.HISTORY.names)


def compact_versions(
    history: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Merge each run of contiguous versions with identical `tracked_cols` into one version.

    The result spans the run and keeps the last version's values and the latest login time.
    `merged_versions` is the number of versions in the run.
    """
    tracked_values = F.struct(*tracked_cols)
    continues_run = (F.col("before.end") == start_at()) & (
        F.col("before.content") == tracked_values
    )
    new_run_start = F.when(~is_true(continues_run), F.struct(*schemas.VERSION_START))
    versions = (
        user_timeline(history)
        .distinct()
        .with_previous("before", end_at().alias("end"), tracked_values.alias("content"))
        .look_back(open_run=nearest_non_null(new_run_start))
        .rows
    )
    run_start = F.coalesce(new_run_start, "open_run").alias("start")
    runs = versions.groupBy("user_id", run_start).agg(
        F.max_by(F.struct(*_VALUE_COLUMNS, *schemas.VERSION_END), start_at()).alias(
            "last"
        ),
        F.max("last_login").alias("latest_login"),
        F.count("*").alias("merged_versions"),
    )
    return (
        runs.select("*", "start.*", "last.*")
        .withColumn("last_login", F.col("latest_login"))
        .select(*schemas.HISTORY.names, "merged_versions")
    )
