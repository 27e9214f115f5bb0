"""Change data capture: build current state (SCD type 1) or history (type 2) from change records.

Changes are first normalized into *events*, which have a sort key (`_sequence`, `_tie`) and an
operation (`_operation`). Precedence depends only on that sort key, so results are unaffected by
arrival order, duplicate rows or micro-batch boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.columns import all_of, is_true
from tideline.operators.grouping import last_per_key
from tideline.operators.timeline import Timeline

SEQUENCE = "_sequence"
TIE = "_tie"
OPERATION = "_operation"
NEXT_SEQUENCE = "_next_sequence"
NEXT_TIE = "_next_tie"

UPSERT = "upsert"
DELETE = "delete"
TRUNCATE = "truncate"


@dataclass(frozen=True)
class CdcConfig:
    """Configuration for a CDC source. Conditions and tie-breakers are SQL expressions.

    Attributes:
        keys: Primary key columns of the target.
        sequence_by: Columns that order a key's changes, compared lexicographically.
        tie_break: Expressions that order changes with the same sequence. Deletes always sort last.
        delete_when: Condition for changes that delete their key.
        truncate_when: Condition for changes that delete every key with an equal or lower sequence.
        except_columns: Columns to exclude from the target.
    """

    keys: Sequence[str]
    sequence_by: Sequence[str]
    tie_break: Sequence[str] = ()
    delete_when: str = "false"
    truncate_when: str = "false"
    except_columns: Sequence[str] = ()

    def can_apply(self) -> Column:
        """Return whether a change has a non-null sequence and key. Truncates need no key."""
        has_key = all_of(F.col(key).isNotNull() for key in self.keys)
        has_sequence = all_of(F.col(column).isNotNull() for column in self.sequence_by)
        return has_sequence & (has_key | is_true(F.expr(self.truncate_when)))


def to_events(changes: DataFrame, rules: CdcConfig) -> DataFrame:
    """Convert valid changes to events. All truncates are given a null key."""
    is_delete = is_true(F.expr(rules.delete_when))
    is_truncate = is_true(F.expr(rules.truncate_when))
    schema = changes.schema
    return changes.where(rules.can_apply()).select(
        *[
            F.when(~is_truncate, F.col(k)).alias(k, metadata=schema[k].metadata)
            for k in rules.keys
        ],
        *[
            name
            for name in schema.names
            if name not in (*rules.keys, *rules.except_columns)
        ],
        F.struct(*rules.sequence_by).alias(SEQUENCE),
        F.struct(is_delete.alias("deletes"), *map(F.expr, rules.tie_break)).alias(TIE),
        F.when(is_truncate, TRUNCATE)
        .when(is_delete, DELETE)
        .otherwise(UPSERT)
        .alias(OPERATION),
    )


def get_invalid_changes(changes: DataFrame, rules: CdcConfig) -> DataFrame:
    """Return the changes that `to_events` drops because of a null key or sequence."""
    return changes.where(~rules.can_apply())


def is_operation(operation: str) -> Column:
    """Return whether an event has the given operation."""
    return F.col(OPERATION) == operation


def get_latest_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest event for each key.

    Deletes are kept as tombstones so that an older change can't reinsert a deleted key.
    """
    return last_per_key(events, keys, [SEQUENCE, TIE])


def max_truncate_sequence(events: DataFrame) -> Column:
    """Return the highest sequence of any truncate in `events`, as a scalar subquery."""
    return events.where(is_operation(TRUNCATE)).agg(F.max(SEQUENCE)).scalar()


def live_events(latest_events: DataFrame, truncate_sequence: Column) -> DataFrame:
    """Return the upserts in `latest_events` that aren't truncated (see `max_truncate_sequence`)."""
    return latest_events.where(
        is_operation(UPSERT) & ~is_true(F.col(SEQUENCE) <= truncate_sequence)
    )


def to_scd1_rows(events: DataFrame) -> DataFrame:
    """Convert events to SCD type 1 rows by dropping the CDC metadata columns."""
    return events.drop(SEQUENCE, TIE, OPERATION)


def link_events(
    events: DataFrame, keys: Sequence[str], handle_skew: bool = True
) -> DataFrame:
    """Keep the last event per key and sequence, and add the sort key of that key's next event.

    If no key has many distinct events, disable `handle_skew` so the events are read only once.
    """
    build_timeline = Timeline.of if handle_skew else Timeline
    return (
        build_timeline(events, keys, [SEQUENCE])
        .distinct(TIE)
        .with_next("_next", SEQUENCE, TIE)
        .rows.withColumns(
            {NEXT_SEQUENCE: F.col("_next")[SEQUENCE], NEXT_TIE: F.col("_next")[TIE]}
        )
        .drop("_next")
    )


def to_scd2_rows(linked_events: DataFrame) -> DataFrame:
    """Convert linked events to SCD type 2 rows, valid from `start_at` until `end_at`."""
    return (
        linked_events.where(is_operation(UPSERT))
        .withColumns({"start_at": F.col(SEQUENCE), "end_at": F.col(NEXT_SEQUENCE)})
        .drop(SEQUENCE, TIE, OPERATION, NEXT_SEQUENCE, NEXT_TIE)
    )


def apply_scd1(changes: DataFrame, rules: CdcConfig) -> DataFrame:
    """Build an SCD type 1 table: the latest values of each key that isn't deleted or truncated."""
    events = to_events(changes, rules)
    return to_scd1_rows(
        live_events(
            get_latest_events(events, rules.keys), max_truncate_sequence(events)
        )
    )


def apply_scd2(changes: DataFrame, rules: CdcConfig) -> DataFrame:
    """Build an SCD type 2 table: one version per change, closed by the key's next change.

    A delete closes the current version without opening a new one. Truncates are ignored.
    """
    return to_scd2_rows(
        link_events(
            to_events(changes, rules).where(~is_operation(TRUNCATE)), rules.keys
        )
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change feed, with `_change_type`, between two snapshots of a keyed table."""
    row = F.struct(*after.columns)
    joined = before.select(*keys, row.alias("old")).join(
        after.select(*keys, row.alias("new")), list(keys), "full"
    )
    old_change_type = F.when(F.expr("new IS NULL"), schemas.DELETE).otherwise(
        schemas.UPDATE_PREIMAGE
    )
    new_change_type = F.when(F.expr("old IS NULL"), schemas.INSERT).otherwise(
        schemas.UPDATE_POSTIMAGE
    )
    return (
        joined.where("NOT old <=> new")
        .select(
            F.stack(F.lit(2), "old", old_change_type, "new", new_change_type).alias(
                "image", "_change_type"
            )
        )
        .where("image IS NOT NULL")
        .select("image.*", "_change_type")
    )
