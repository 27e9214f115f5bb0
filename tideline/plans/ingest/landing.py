"""Flows that ingest a topic into its bronze table and archive sink.

    topic --- land ---------> bronze
      |                        |  ^
      |           copy_to_sink |  | backfill (once)
      |                        v  |
      +-- load_history (once) > sink

The sink is stored separately from all other tables and survives a full refresh. It lets a new
bronze table recover records that are past the broker's retention period.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.concurrency import run_concurrently
from tideline.functions.identity import record_id
from tideline.functions.text import decode_utf8
from tideline.operators.grouping import first_per_key
from tideline.operators.skew import LookupTable
from tideline.plans.ingest import archive
from tideline.sources import files
from tideline.sources.change_feed import ChangeFeed, filter_change_types
from tideline.sources.tables import ParquetTable
from tideline.sources.topics import EARLIEST, LATEST, StartPosition, TopicSource
from tideline.streaming.dedup import deduplicate_batch
from tideline.streaming.flows import Target, run_flow

_TOPIC_RECORD_KEY = ("topic", *schemas.RECORD_KEY)


def table_name(topic: str) -> str:
    """Validate a topic name and normalize it for use in table names."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", topic):
        raise ValueError(f"not a topic name: {topic!r}")
    return re.sub(r"[-.]", "_", topic)


def with_text(records: DataFrame) -> DataFrame:
    """Add a `value_str` column with the record value decoded as UTF-8."""
    return records.withColumn("value_str", decode_utf8("record_value"))


def to_bronze(records: DataFrame) -> DataFrame:
    """Convert records to the bronze schema, adding a record ID, decoded value and ingest time."""
    metadata_cols = {"record_id": record_id(), "ingest_time": F.current_timestamp()}
    return with_text(records).withColumns(metadata_cols).select(*schemas.BRONZE.names)


class TopicIngest:
    """Manages a topic's bronze table under `root`, its sink under `sink_root`, and their flows.

    Args:
        existing_feed: Path to an existing Parquet change feed that seeds the bronze table.
        existing_sink: Path to existing Parquet bronze rows that seed the sink.
        land_once: If True, skip records already in bronze, regardless of which flow wrote them.
            Otherwise bronze keeps every delivery, including duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        root: str,
        sink_root: str,
        existing_feed: str | None = None,
        existing_sink: str | None = None,
        land_once: bool = False,
    ):
        self.spark = spark
        self.topic = topic
        self.land_once = land_once
        self.bronze_name = f"{table_name(topic)}_bronze"
        self.sink_name = f"{table_name(topic)}_sink"
        self.bronze = ChangeFeed(spark, f"{root}/{self.bronze_name}", existing_feed)
        self.sink = ParquetTable(
            spark, f"{sink_root}/{self.sink_name}", schemas.BRONZE, existing_sink
        )
        self._flows = f"{root}/flows/{self.bronze_name}"

    def run(self, source: TopicSource, start: StartPosition = LATEST) -> None:
        """Bring both tables up to date. Idempotent and safe to retry after a failure."""
        self.backfill()
        self.land(source, start)
        run_concurrently(
            self.spark, [lambda: self.load_history(source), self.copy_to_sink]
        )

    def backfill(self) -> int:
        """Backfill bronze once with each record's earliest sink row; return the commit version.

        The backfill counts as complete even if the sink is empty or missing, so rows archived
        later are not loaded back into bronze.
        """
        if self.land_once:
            deduplicated = first_per_key(
                self.sink.read(), _TOPIC_RECORD_KEY, ["ingest_time", "record_id"]
            )
        else:
            deduplicated = first_per_key(
                self.sink.read(), ["record_id"], ["ingest_time"]
            )
        return self.bronze.insert(deduplicated, "backfill")

    def land(
        self, source: TopicSource, start: StartPosition = LATEST, at_once: bool = False
    ) -> None:
        """Append new records to bronze: one commit per micro-batch, or just one if `at_once`."""
        checkpoint_dir = f"{self._flows}/land"
        records = source.stream(self.spark, self.topic, start, checkpoint_dir, at_once)
        run_flow(records, checkpoint_dir, Target(self._insert))

    def load_history(self, source: TopicSource) -> None:
        """Run a one-time load of all records retained by the broker into the sink."""
        checkpoint_dir = f"{self._flows}/load_history"
        if files.exists(self.spark, f"{checkpoint_dir}/finished"):
            return
        records = source.stream(self.spark, self.topic, EARLIEST, checkpoint_dir)
        run_flow(records, checkpoint_dir, Target(self.sink.append, to_bronze))
        files.make_folder(self.spark, f"{checkpoint_dir}/finished")

    def copy_to_sink(self) -> None:
        """Append new insert-only bronze commits to the sink, skipping all other commits."""
        target = Target(
            self._copy_pure_inserts,
            lambda feed: filter_change_types(feed, schemas.INSERT),
        )
        run_flow(self.bronze.stream(), f"{self._flows}/copy_to_sink", target)

    def purge_sink(self) -> None:
        """Deduplicate the sink and remove records that were deleted from bronze."""
        # Copy pending inserts first; copying them after the purge would restore deleted records.
        self.copy_to_sink()
        archive.purge_sink(self.sink, self.bronze.read())

    def _insert(self, records: DataFrame, write_id: str) -> None:
        if self.land_once:
            records = deduplicate_batch(records, self.bronze.read(), _TOPIC_RECORD_KEY)
        self.bronze.insert(to_bronze(records), write_id)

    def _copy_pure_inserts(self, inserts: DataFrame, write_id: str) -> None:
        # A micro-batch may contain a partial commit, so check the feed for non-insert changes.
        version_range = inserts.agg(
            F.min("_commit_version"), F.max("_commit_version")
        ).first()
        if version_range[0] is None:
            return
        non_inserts = self.bronze.read(*version_range).where(
            F.col("_change_type") != schemas.INSERT
        )
        skipped_commits = LookupTable(
            non_inserts.select("_commit_version").distinct(), ["_commit_version"]
        )
        self.sink.append(skipped_commits.join_to(inserts, "left_anti"), write_id)


def ingest_topics(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str],
    root: str,
    sink_root: str,
    start: StartPosition = LATEST,
) -> list[TopicIngest]:
    """Ingest multiple topics concurrently, each into tables named after it.

    A new `root` with the same `sink_root` is a full refresh: bronze is reloaded from the sinks.
    """
    if len(set(map(table_name, topics))) < len(topics):
        raise ValueError(f"some of these topics would share their tables: {topics}")
    ingests = [TopicIngest(spark, topic, root, sink_root) for topic in topics]
    run_concurrently(spark, (partial(ingest.run, source, start) for ingest in ingests))
    return ingests
