"""Slowly changing dimension (SCD) Type 1 and Type 2 tables, updated incrementally.

Both store CDC events (see `operators.cdc`) and write only those that a batch changes. `read`
returns the user-facing view, without tombstones or internal metadata columns.

If `version_by` (the commit version column) is set, the table also maintains its own change `feed`
and must receive complete commits in order. The feed is written before the change becomes visible
in the table, so a retry after a failure between the two writes sees the same table state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.concurrency import run_concurrently
from tideline.functions.columns import collect_as_literals, null_safe_join_condition
from tideline.operators import cdc
from tideline.operators.cdc import NEXT_SEQUENCE, OPERATION, SEQUENCE, TIE, CdcConfig
from tideline.operators.grouping import union_by_name
from tideline.operators.skew import LookupTable
from tideline.operators.table_changes import (
    BASELINE_VERSION,
    VERSION,
    scd1_changes,
    scd2_changes,
)
from tideline.sources.keyed import KeyedTable
from tideline.sources.scratch import materialize
from tideline.sources.tables import APPEND, ParquetTable, Write, create_empty_df


class Scd1Table:
    """SCD Type 1 table with the current row per key. Input changes follow `change_schema`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        change_schema: StructType,
        rules: CdcConfig,
        version_by: str | None = None,
    ):
        self.rules = rules
        self.version_by = version_by
        events = cdc.to_events(create_empty_df(spark, change_schema), rules)
        self.events = KeyedTable(spark, f"{path}/events", events.schema, rules.keys)
        self.feed = _open_feed_table(spark, path, cdc.to_scd1_rows(events).schema)
        self.parts = [self.feed, self.events]

    def read(self) -> DataFrame:
        """Return the current rows."""
        return cdc.to_scd1_rows(self.live_events())

    def live_events(self) -> DataFrame:
        """Return the events that the current rows are derived from."""
        stored_events = self.events.read()
        return cdc.live_events(stored_events, cdc.max_truncate_sequence(stored_events))

    def merge(self, changes: DataFrame, write_id: str) -> None:
        """Apply a batch of changes."""
        if self.events.has(write_id):
            return
        if not self.version_by:
            return self.events.upsert(self.advances(changes), write_id)
        keys = self.rules.keys
        events = _to_stored_events(changes, self.rules, self.version_by)
        events = materialize(cdc.get_latest_events(events, [*keys, VERSION]))
        if not self.events.is_new():
            events = events.unionByName(
                _with_baseline_version(materialize(self.affected_by(events)))
            )
        self.feed.append(scd1_changes(events, keys), write_id)
        self.events.upsert(
            cdc.get_latest_events(events, keys).where(
                F.col(VERSION) > BASELINE_VERSION
            ),
            write_id,
        )

    def expire_tombstones(self, before: object, write_id: str) -> None:
        """Remove tombstones whose first sequence column is less than `before`.

        Tombstones are otherwise retained indefinitely. Once one is removed, a late change older
        than the delete would reinsert its key.
        """
        is_expired = F.col(SEQUENCE)[self.rules.sequence_by[0]] < before
        expired = self.events.read().where(cdc.is_operation(cdc.DELETE) & is_expired)
        self.events.upsert(expired.limit(0), write_id, remove=expired)

    def advances(self, changes: DataFrame) -> DataFrame:
        """Return the events a merge would store: each key's latest, if newer than the stored one."""
        keys = self.rules.keys
        latest_events = cdc.get_latest_events(
            _to_stored_events(changes, self.rules), keys
        )
        if self.events.is_new():
            return latest_events
        latest_events = materialize(latest_events)
        stored_events = self.events.read_matching(latest_events).alias("old")
        is_outdated = F.expr(
            f"(new.{SEQUENCE}, new.{TIE}) <= (old.{SEQUENCE}, old.{TIE})"
        )
        return latest_events.alias("new").join(
            stored_events,
            null_safe_join_condition("new", "old", keys) & is_outdated,
            "anti",
        )

    def affected_by(self, events: DataFrame) -> DataFrame:
        """Return the stored events needed to apply `events`: matching keys and the latest truncate.

        If `events` contains a truncate, return all stored events.
        """
        if (
            self.events.is_new()
            or not events.where(cdc.is_operation(cdc.TRUNCATE)).isEmpty()
        ):
            return self.events.read()
        truncate_key = events.sparkSession.range(1).drop("id")
        return self.events.read_matching(
            union_by_name(events.select(*self.rules.keys), truncate_key)
        )

    def effect(self, pending_events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the affected keys' live events before and after the unwritten `pending_events`."""
        before = materialize(self.affected_by(pending_events))
        combined_events = before.unionByName(pending_events)
        after = cdc.get_latest_events(combined_events, self.rules.keys)
        return (
            cdc.live_events(before, cdc.max_truncate_sequence(before)),
            cdc.live_events(after, cdc.max_truncate_sequence(combined_events)),
        )


class Scd2Table:
    """SCD Type 2 table with the full history per key. Input changes follow `change_schema`.

    Each key's `latest` event is stored separately from the `closed` events, which make up most of
    the data. In-order changes need only `latest`. Closed events are read only when a batch has a
    late-arriving change, and then only those that ended after that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        change_schema: StructType,
        rules: CdcConfig,
        version_by: str | None = None,
    ):
        self.rules = rules
        self.version_by = version_by
        events = cdc.to_events(create_empty_df(spark, change_schema), rules)
        linked_events = events.withColumn(NEXT_SEQUENCE, F.col(SEQUENCE))
        self.latest = KeyedTable(spark, f"{path}/latest", events.schema, rules.keys)
        self.closed = KeyedTable(
            spark,
            f"{path}/closed",
            linked_events.schema,
            [*rules.keys, SEQUENCE],
            order_by=f"{NEXT_SEQUENCE}.`{rules.sequence_by[0]}`",
        )
        self.feed = _open_feed_table(
            spark, path, cdc.to_scd2_rows(linked_events).schema
        )
        self.parts = [self.feed, self.closed, self.latest]

    def read(self) -> DataFrame:
        """Return all row versions, each valid from `start_at` until `end_at`."""
        return cdc.to_scd2_rows(self.linked_events())

    def linked_events(self) -> DataFrame:
        """Return all events, including deletes, each with the sequence of its key's next event."""
        return union_by_name(self._closed_events(), self.latest.read())

    def merge(self, changes: DataFrame, write_id: str) -> None:
        """Apply a batch of changes. `changes` is evaluated more than once."""
        if self.latest.has(write_id):
            return
        if (unfinished := self._unfinished_merge()) and unfinished.write_id != write_id:
            raise RuntimeError(
                f"merge {unfinished.write_id} was interrupted; repeat it first"
            )
        keys = self.rules.keys
        events = _to_stored_events(changes, self.rules, self.version_by)
        events = events.where(~cdc.is_operation(cdc.TRUNCATE))
        if self.version_by:
            events = materialize(
                cdc.get_latest_events(events, [*keys, SEQUENCE, VERSION])
            )
        if self.latest.is_new():
            stored_events = create_empty_df(changes.sparkSession, self.closed.schema)
        else:
            stored_events = self._within_reach(events)

        tagged_events = stored_events.withColumn(
            "_stored", F.struct(NEXT_SEQUENCE)
        ).drop(NEXT_SEQUENCE)
        combined_events = union_by_name(tagged_events, events)
        is_changed = (
            f"_stored IS NULL OR NOT _stored.{NEXT_SEQUENCE} <=> {NEXT_SEQUENCE}"
        )

        def write_feed() -> None:
            versioned_events = events.unionByName(
                _with_baseline_version(stored_events.drop(NEXT_SEQUENCE))
            )
            self.feed.append(scd2_changes(versioned_events, keys), write_id)

        def write_closed() -> None:
            closed_events = cdc.link_events(combined_events, keys).where(
                f"{NEXT_SEQUENCE} IS NOT NULL"
            )
            self.closed.upsert(closed_events.where(is_changed), write_id)

        writes = [write_feed, write_closed] if self.version_by else [write_closed]
        run_concurrently(changes.sparkSession, writes)
        self.latest.upsert(
            cdc.get_latest_events(combined_events, keys).where("_stored IS NULL"),
            write_id,
        )

    def _closed_events(self) -> DataFrame:
        """Read the closed events, hiding any partial merge. Writing `latest` commits a merge."""
        unfinished = self._unfinished_merge()
        return self.closed.read(before=unfinished and unfinished.number)

    def _unfinished_merge(self) -> Write | None:
        committed_ids = {write.write_id for write in self.latest.storage.writes()}
        upserts = (
            write for write in self.closed.storage.writes() if write.kind == APPEND
        )
        return next(
            (write for write in upserts if write.write_id not in committed_ids), None
        )

    def _within_reach(self, events: DataFrame) -> DataFrame:
        """Return the stored events that the incoming `events` could close, split or replace."""
        keys = list(self.rules.keys)
        min_sequences = materialize(
            events.groupBy(*keys).agg(F.min(SEQUENCE).alias("_earliest"))
        )
        latest_events = materialize(
            self.latest.read_matching(min_sequences).join(min_sequences, keys)
        )
        late_keys = latest_events.where(f"_earliest < {SEQUENCE}").select(
            *keys, "_earliest"
        )
        closed_events = create_empty_df(events.sparkSession, self.closed.schema)
        if not late_keys.isEmpty():
            (cutoff,) = collect_as_literals(
                late_keys.agg(F.min("_earliest")[self.rules.sequence_by[0]])
            )
            recent_events = self._closed_events().where(
                F.expr(self.closed.order_by) >= cutoff
            )
            closed_events = (
                LookupTable(late_keys, keys)
                .join_to(recent_events)
                .where(f"{NEXT_SEQUENCE} > _earliest")
            )
            closed_events = materialize(closed_events)
        return union_by_name(closed_events, latest_events).drop("_earliest")


def _to_stored_events(
    changes: DataFrame, rules: CdcConfig, version_by: str | None = None
) -> DataFrame:
    """Convert changes to events. Tombstones keep their key and metadata; other values are nulled."""
    if version_by:
        changes = changes.withColumn(VERSION, F.col(version_by).cast("bigint"))
    events = cdc.to_events(changes, rules)
    preserved_cols = (*rules.keys, SEQUENCE, TIE, OPERATION, VERSION)
    value_cols = [name for name in events.columns if name not in preserved_cols]
    return events.withColumns(
        {name: F.when(cdc.is_operation(cdc.UPSERT), F.col(name)) for name in value_cols}
    )


def _with_baseline_version(stored_events: DataFrame) -> DataFrame:
    return stored_events.withColumn(VERSION, F.lit(BASELINE_VERSION))


def _open_feed_table(
    spark: SparkSession, path: str, row_schema: StructType
) -> ParquetTable:
    commit_fields = [schemas.COMMIT["_change_type"], schemas.COMMIT["_commit_version"]]
    return ParquetTable(
        spark, f"{path}/feed", StructType([*row_schema, *commit_fields])
    )
