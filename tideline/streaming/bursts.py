"""Incremental detection of message bursts per key, with support for out-of-order records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.columns import collect_as_literals
from tideline.functions.times import to_micros
from tideline.operators.sessions import merge_spans, to_spans
from tideline.operators.skew import LookupTable
from tideline.sources.keyed import KeyedTable
from tideline.sources.scratch import materialize
from tideline.sources.tables import ParquetTable
from tideline.streaming.dedup import deduplicate_batch
from tideline.streaming.flows import Target

_KEYS = ["record_key"]
_BURST_SCHEMA = (
    "record_key binary, first_ts timestamp, last_ts timestamp, record_count bigint"
)


class BurstTable:
    """Per-key sessions for one topic, where each record is within `gap` of the previous one.

    Spark's `session_window` needs a watermark to emit results and processes each key in one task.
    This table never drops late records, and a late record can merge two stored sessions.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta):
        self.gap = gap
        self.runs = KeyedTable(
            spark, f"{path}/runs", _BURST_SCHEMA, [*_KEYS, "first_ts"], "last_ts"
        )
        self.seen = ParquetTable(
            spark, f"{path}/seen", "topic_partition int, record_offset bigint"
        )
        self.target = Target(self._add, _select_keyed_records)

    def read(self, min_records: int = 2) -> DataFrame:
        """Return the bursts: sessions with at least `min_records` records."""
        return self.runs.read().where(F.col("record_count") >= min_records)

    def _add(self, records: DataFrame, write_id: str) -> None:
        # Write `seen` last so that a retry after a partial write finds the same new records.
        if self.seen.find(write_id):
            return
        new_records = materialize(deduplicate_batch(records, self.seen.read()))
        spans = to_spans(new_records, _KEYS, "record_ts", self.gap)
        if self.runs.is_new():
            self.runs.upsert(merge_spans(spans, _KEYS, self.gap), write_id)
        elif not self.runs.has(write_id):
            stored_sessions = materialize(self._runs_within_reach(new_records))
            merged_sessions = materialize(
                merge_spans(spans.unionByName(stored_sessions), _KEYS, self.gap)
            )
            superseded_sessions = stored_sessions.join(
                merged_sessions, self.runs.keys, "left_anti"
            )
            self.runs.upsert(merged_sessions, write_id, remove=superseded_sessions)
        self.seen.append(new_records, write_id)

    def _runs_within_reach(self, new_records: DataFrame) -> DataFrame:
        cutoff = F.timestamp_micros(
            F.unix_micros(F.min("record_ts")) - to_micros(self.gap)
        )
        key_cutoffs = LookupTable(
            new_records.groupBy(*_KEYS).agg(cutoff.alias("_since")), _KEYS
        )
        (min_cutoff,) = collect_as_literals(key_cutoffs.rows.agg(F.min("_since")))
        recent_sessions = self.runs.read().where(F.col("last_ts") >= min_cutoff)
        return (
            key_cutoffs.join_to(recent_sessions)
            .where("last_ts >= _since")
            .drop("_since")
        )


def _select_keyed_records(records: DataFrame) -> DataFrame:
    return records.where("record_key IS NOT NULL").select(
        *_KEYS, *schemas.RECORD_KEY, "record_ts"
    )
