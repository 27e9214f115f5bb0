"""Compute the change feed of an SCD type 1 or type 2 table for multiple commits in one pass.

Both functions take CDC events (see `cdc`) tagged with their commit `VERSION`; previously stored
events use `BASELINE_VERSION`. They return target table rows with `_change_type` and
`_commit_version`, and the result does not depend on how commits are batched. Each regular window
partition here holds only a few rows per commit in the batch, however many changes a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline import schemas, settings
from tideline.functions.columns import is_true
from tideline.operators import cdc
from tideline.operators.cdc import SEQUENCE, TIE
from tideline.operators.grouping import union_by_name
from tideline.operators.timeline import Timeline, nearest_non_null

VERSION = "_version"
# Sentinel that is lower than any real commit version.
BASELINE_VERSION = -(2**63)


def scd1_changes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the SCD type 1 change feed from the last event per key and version.

    An event is current from its version until a later event supersedes it. It is visible (`shown`)
    if it is an upsert not yet covered by a truncate, and is removed when superseded or truncated.
    """
    version_window = Window.partitionBy(*keys).orderBy(VERSION)
    sort_key = F.struct(SEQUENCE, TIE)
    version = F.col(VERSION)
    prior_max = F.max(sort_key).over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    event_state = F.struct(version.alias("version"), "shown", "truncated_at")
    states = (
        events.where(~cdc.is_operation(cdc.TRUNCATE))
        .withColumn("is_late", is_true(sort_key <= prior_max))
        .where("NOT is_late")
        .withColumn("truncates", _collect_truncates(events))
        .withColumn("truncated_at", _first_truncate_version())
        .drop("truncates")
        .withColumn(
            "shown",
            cdc.is_operation(cdc.UPSERT) & ~is_true(F.col("truncated_at") <= version),
        )
        .withColumn("former", F.lag(event_state).over(version_window))
        .withColumn("successor", F.lead(event_state).over(version_window))
        .where("shown")
    )
    # Removing a row and adding its successor in the same version counts as an update.
    replaces_previous = F.col("former.shown") & ~is_true(
        F.col("former.truncated_at") < version
    )
    end_version = F.least("successor.version", "truncated_at")
    is_replaced = F.col("successor.shown") & (F.col("successor.version") == end_version)
    return _states_to_change_feed(
        states, _values(events), replaces_previous, end_version, is_replaced
    )


def scd2_changes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the SCD type 2 change feed from the last event per key, sequence and version.

    The row for a key and sequence changes whenever a commit adds an event with a higher tie-breaker
    or gives the row an earlier end. `events` is read several times.
    """
    row_key = [*keys, SEQUENCE]
    value_columns = [name for name in _values(events) if name not in keys]
    version_window = Window.partitionBy(*row_key).orderBy(VERSION)
    event = F.struct(
        TIE, cdc.is_operation(cdc.UPSERT).alias("shown"), *value_columns
    ).alias("event")
    comparison_key = F.struct(F.col("event")[TIE], "end_at")
    states = (
        union_by_name(
            events.select(*row_key, VERSION, event), _find_candidate_ends(events, keys)
        )
        .groupBy(*row_key, VERSION)
        .agg(F.any_value("event", True).alias("event"), F.min("end_at").alias("end_at"))
        .select(
            *row_key,
            VERSION,
            F.max_by("event", F.col("event")[TIE]).over(version_window).alias("event"),
            F.min("end_at").over(version_window).alias("end_at"),
        )
        .withColumn(
            "is_same",
            comparison_key.eqNullSafe(F.lag(comparison_key).over(version_window)),
        )
        .where("NOT is_same")
        .withColumns(
            {
                "_replaces": F.lag("event.shown").over(version_window),
                "_leaves_at": F.lead(VERSION).over(version_window),
                "_is_replaced": F.lead("event.shown").over(version_window),
            }
        )
        .where("event.shown")
    )
    columns = [
        *keys,
        *(f"event.{name}" for name in value_columns),
        F.col(SEQUENCE).alias("start_at"),
    ]
    transition_columns = map(F.col, ["_replaces", "_leaves_at", "_is_replaced"])
    return _states_to_change_feed(states, [*columns, "end_at"], *transition_columns)


def _values(events: DataFrame) -> list[str]:
    return cdc.to_scd1_rows(events).drop(VERSION).columns


def _states_to_change_feed(
    states: DataFrame,
    columns: Sequence[Column | str],
    replaces_previous: Column,
    end_version: Column,
    is_replaced: Column,
) -> DataFrame:
    start_change_type = F.when(replaces_previous, schemas.UPDATE_POSTIMAGE).otherwise(
        schemas.INSERT
    )
    end_change_type = F.when(is_replaced, schemas.UPDATE_PREIMAGE).otherwise(
        schemas.DELETE
    )
    stacked = F.stack(
        F.lit(2), start_change_type, F.col(VERSION), end_change_type, end_version
    )
    changes = states.select(*columns, stacked.alias("_change_type", "_commit_version"))
    return changes.where(F.col("_commit_version") > BASELINE_VERSION)


def _collect_truncates(events: DataFrame) -> Column:
    """Collect the truncate events into an array. There is at most one per version."""
    truncates = events.where(cdc.is_operation(cdc.TRUNCATE))
    return truncates.agg(F.collect_list(F.struct(VERSION, SEQUENCE))).scalar()


def _first_truncate_version() -> Column:
    applicable = F.filter(
        "truncates", lambda truncate: truncate[SEQUENCE] >= F.col(SEQUENCE)
    )
    return F.array_min(applicable[VERSION])


def _find_candidate_ends(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return candidate (start, end) sequence pairs per key and the version from which both exist.

    The candidates include every pair that is ever adjacent. Two sequences become adjacent when one
    arrives next to the other among those from the same or earlier versions. Recursively bisecting
    the version range splits these into a logarithmic number of groups: at each level, sequences in
    an upper half are paired with the nearest preceding and following ones in the lower half.
    """
    new_version = F.nullif(VERSION, F.lit(BASELINE_VERSION))
    row_count, min_version, max_version = events.agg(
        F.count("*"), F.min(new_version), F.max(new_version)
    ).first()
    min_version = min_version or 0
    max_version = max_version or 0
    max_level = (max_version - min_version + 1).bit_length()
    version_offset = f"(greatest({VERSION}, {min_version - 1}L) - {min_version - 1}L)"
    is_upper_half = F.expr(f"shiftright({version_offset}, _level - 1) % 2 = 1")
    current = F.struct(SEQUENCE, VERSION)
    is_leaf_level = F.col("_level") == 0
    grouped = (
        events.select(*keys, SEQUENCE, VERSION)
        .withColumn("_level", F.expr(f"explode(sequence(0, {max_level}))"))
        .withColumn("_group", F.expr(f"shiftright({version_offset}, _level)"))
    )
    candidate = nearest_non_null(F.when(is_leaf_level | ~is_upper_half, current))
    # No group is larger than `events`, regardless of the number of levels.
    build_timeline = (
        Timeline.of
        if row_count > settings.small_input_rows(events.sparkSession)
        else Timeline
    )
    timeline = build_timeline(grouped, [*keys, "_level", "_group"], [SEQUENCE, VERSION])
    with_neighbours = (
        timeline.look_back(_before=candidate).look_ahead(_after=candidate).rows
    )
    pairs = F.stack(F.lit(2), "_before", current, current, "_after").alias(
        "opening", "closing"
    )
    opening = F.col("opening")
    closing = F.col("closing")
    return (
        with_neighbours.where(is_leaf_level | is_upper_half)
        .select(*keys, pairs)
        .where(opening[SEQUENCE] < closing[SEQUENCE])
        .select(
            *keys,
            opening[SEQUENCE].alias(SEQUENCE),
            F.greatest(opening[VERSION], closing[VERSION]).alias(VERSION),
            closing[SEQUENCE].alias("end_at"),
        )
    )
