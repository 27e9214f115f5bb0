"""Lakehouse tables for the profile topic, and the pipeline runs that update them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideline import schemas
from tideline.concurrency import run_concurrently
from tideline.operators.skew import LookupTable
from tideline.plans.bronze import audit, edits
from tideline.plans.bronze.state import live_rows
from tideline.plans.ingest.landing import TopicIngest
from tideline.plans.privacy.erasure import ErasedUsers
from tideline.plans.profiles.tables import (
    CurrentProfiles,
    ProfileHistory,
    Quarantine,
    apply_commits,
)
from tideline.plans.quality.tables import ExpectationLog, RejectedChanges
from tideline.sources import files, scratch
from tideline.sources.keyed import KeyedTable
from tideline.sources.named import Namespace
from tideline.sources.tables import MaterializedView, ParquetTable
from tideline.sources.topics import LATEST, PROFILES_TOPIC, StartPosition, TopicSource
from tideline.streaming.flows import run_flow


class DerivedTables:
    """Tables derived from one bronze table, stored in one directory with their checkpoints."""

    def __init__(self, spark: SparkSession, root: str, ingest: TopicIngest):
        self.spark = spark
        self.root = root
        self.ingest = ingest
        self.bronze = ingest.bronze
        self.sink = ingest.sink
        self.profiles = CurrentProfiles(spark, f"{root}/profiles", has_feed=True)
        self.history = ProfileHistory(spark, f"{root}/profiles_scd2", has_feed=True)
        self.quarantine = Quarantine(spark, f"{root}/profiles_quarantine")
        self.rejects = RejectedChanges(spark, f"{root}/profiles_rejects")
        self.expectations = ExpectationLog(spark, f"{root}/expectation_metrics")
        self.commits = audit.CommitCounts(spark, f"{root}/profile_commits")
        self.deleted = audit.DeletedRecords(spark, f"{root}/deleted_records")
        self.deleted_count = MaterializedView(
            spark, f"{root}/deleted_count", audit.DELETED_COUNT_SCHEMA
        )
        self.offset_draw = MaterializedView(
            spark, f"{root}/offset_draw", edits.OFFSET_SAMPLE_SCHEMA
        )

    def propagate(self, strict: bool = False) -> None:
        """Apply new bronze commits downstream, refreshing the materialized views if bronze changed.

        The flows are independent and run concurrently. The five tables that need the payload share
        one flow so that it is parsed only once. The profiles and history tables also append to
        their own change feeds.
        """
        write_id = f"bronze-{self.bronze.head().version}"
        checkpoint_root = f"{self.root}/flows"
        stream_feed = self.bronze.stream
        payload_tables = (
            self.profiles,
            self.history,
            self.quarantine,
            self.rejects,
            self.expectations,
        )

        def update_profiles() -> None:
            targets = [table.target for table in payload_tables]
            apply_commits(
                self.bronze, f"{checkpoint_root}/profiles", *targets, strict=strict
            )
            self.offset_draw.replace(
                edits.sample_offsets(self.profiles.read()), write_id
            )

        def update_deleted() -> None:
            run_flow(
                stream_feed(), f"{checkpoint_root}/deleted_records", self.deleted.target
            )
            self.deleted_count.replace(self.deleted.count(), write_id)

        def update_commits() -> None:
            run_flow(
                stream_feed(), f"{checkpoint_root}/profile_commits", self.commits.target
            )

        jobs = [
            update_profiles,
            update_deleted,
            update_commits,
            self.ingest.copy_to_sink,
        ]
        run_concurrently(self.spark, jobs)

    def compact(self) -> None:
        """Compact each table's accumulated writes into one to speed up reads.

        Bronze is not compacted because its directories are the commits of its change feed.
        """
        other_tables = [self.rejects, self.commits.table, self.expectations.table]
        run_concurrently(
            self.spark,
            [table.compact for table in (*self._personal_tables(), *other_tables)],
        )

    def erase(self, requests: DataFrame) -> list[str]:
        """Erase the users in `requests.user_id` from every table and verify their removal.

        No change feed commit is emitted, since it would identify the users. Safe to retry after a
        failure. Returns the superseded directories, which hold the old data until their owner
        expires them.
        """
        self.propagate()
        with scratch.scope(self.spark):
            users = ErasedUsers(requests)
            tables = [self.bronze, *self._personal_tables()]
            rewrites = [
                partial(table.rewrite, "erasure", users.remove_from) for table in tables
            ]
            run_concurrently(self.spark, rewrites)
            # A malformed payload may have no user ID, so drop rejects whose bronze record was erased.
            self.rejects.rewrite(
                "erasure", partial(_filter_rejects_in_feed, self.bronze.read())
            )
            self.deleted_count.refresh(self.deleted.count())
            for name, df in self.by_name().items():
                if {"user_id", "record_key"} & set(df.columns):
                    users.check_gone(df, name)
        return [
            path
            for table in (*tables, self.rejects)
            for path in table.superseded_paths()
        ]

    def by_name(self) -> dict[str, DataFrame]:
        """Return the current snapshot of every table, keyed by table name."""
        feed = self.bronze.read()
        return {
            "profiles_bronze": live_rows(feed),
            "profiles_cdf": feed,
            "profiles_sink": self.sink.read(),
            "profiles": self.profiles.read(),
            "profiles_scd2": self.history.read(),
            "profiles_feed": self.profiles.read_feed(),
            "profiles_scd2_feed": self.history.read_feed(),
            "profiles_quarantine": self.quarantine.read(),
            "profiles_rejects": self.rejects.read(),
            "expectation_metrics": self.expectations.read(),
            "profile_commits": self.commits.read(),
            "deleted_records": self.deleted.read(),
            "deleted_count": self.deleted_count.read(),
            "offset_draw": self.offset_draw.read(),
        }

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for `spark.sql`."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)

    def _personal_tables(self) -> list[ParquetTable | KeyedTable]:
        """Return the tables downstream of bronze whose rows contain a user identifier."""
        return [
            *self.profiles.parts,
            *self.history.parts,
            self.quarantine,
            self.deleted,
            self.sink,
        ]


def _filter_rejects_in_feed(feed: DataFrame, rejects: DataFrame) -> DataFrame:
    join_keys = [*schemas.BRONZE_KEY, "change_type", "commit_version"]
    feed_keys = (
        feed.withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES)
        .select(*join_keys)
        .distinct()
    )
    return LookupTable(feed_keys, join_keys).join_to(rejects, "left_semi")


class Lakehouse:
    """The profile tables under `root` and their sink under `sink_root`.

    Tables and checkpoints are stored in a numbered generation. A full refresh starts a new
    generation and leaves the old files in place. The sink is shared across generations.

    Args:
        existing_feed: Path to a Parquet change feed that seeds the first generation. It is treated
            as already loaded, so ingestion resumes after its offsets and one-time flows are skipped.
        existing_sink: Path to Parquet bronze rows that seed the sink.
        strict: Fail on a malformed payload instead of writing it to the rejects table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sink_root: str,
        topic: str = PROFILES_TOPIC,
        existing_feed: str | None = None,
        existing_sink: str | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.sink_root = sink_root
        self.topic = topic
        self.existing_feed = existing_feed
        self.existing_sink = existing_sink
        self.strict = strict

    def tables(self) -> DerivedTables:
        """Return the tables of the current generation."""
        generation = self._generation()
        generation_dir = self._folder(generation)
        seed_path = self.existing_feed if generation == 0 else None
        ingest = TopicIngest(
            self.spark,
            self.topic,
            generation_dir,
            self.sink_root,
            seed_path,
            self.existing_sink,
        )
        return DerivedTables(self.spark, generation_dir, ingest)

    def update(
        self, source: TopicSource, start: StartPosition = LATEST
    ) -> DerivedTables:
        """Run one scheduled update: ingest new topic records, update every table, and stop.

        New records are ingested in a single commit. `start` is the starting position in the topic
        for a new bronze table; later runs ignore it.
        """
        tables = self.tables()
        if self.existing_feed and self._generation() == 0:
            tables.ingest.land(source, tables.bronze.read(), at_once=True)
            tables.propagate(self.strict)
        else:
            tables.ingest.backfill()
            # Set the live flow's starting offsets first, so the historical load leaves no gap.
            tables.ingest.land(source, start, at_once=True)
            load_history = partial(tables.ingest.load_history, source)
            run_concurrently(
                self.spark, [load_history, partial(tables.propagate, self.strict)]
            )
        files.make_folder(self.spark, f"{tables.root}/loaded")
        return tables

    def full_refresh(self, source: TopicSource) -> DerivedTables:
        """Rebuild all other tables from the sink, or resume an interrupted full refresh.

        The sink retains deleted records, so they are restored unless it is purged first.
        """
        generation = self._generation()
        if generation == 0 or files.exists(
            self.spark, f"{self._folder(generation)}/loaded"
        ):
            files.make_folder(self.spark, self._folder(generation + 1))
        return self.update(source)

    def publish(
        self, namespace: str, sink_namespace: str, file_format: str = "parquet"
    ) -> dict[str, str]:
        """Publish the sink, profiles and history as file-based catalog tables.

        The sink is published incrementally and stays under `sink_root`. The other two are fully
        rewritten if they have changed. Returns the qualified name of each table.
        """
        tables, spark = self.tables(), self.spark
        silver = Namespace(spark, namespace, f"{self.root}/published", file_format)
        archive = Namespace(
            spark, sink_namespace, f"{self.sink_root}/published", file_format
        )

        def publish_snapshot(name: str, table: CurrentProfiles | ProfileHistory) -> str:
            snapshot_id = (
                f"{self._generation()}-{table.parts[-1].storage.next_number()}"
            )
            return silver.publish(
                name, table.read().schema, snapshot_id, {"rows": table.read}
            )

        def publish_incremental(name: str, table: ParquetTable) -> str:
            write_numbers = {write.path: write.number for write in table.writes()}
            paths = {
                str(write_numbers.get(path, 0)): path for path in table.live_paths()
            }
            readers = {
                part: partial(table.read_paths, [path]) for part, path in paths.items()
            }
            return archive.publish(
                name, table.schema, next(iter(readers), "0"), readers
            )

        jobs = {
            tables.ingest.sink_name: partial(publish_incremental, table=tables.sink),
            "profiles": partial(publish_snapshot, table=tables.profiles),
            "profiles_scd2": partial(publish_snapshot, table=tables.history),
        }
        qualified_names = run_concurrently(
            spark, [partial(job, name) for name, job in jobs.items()]
        )
        return dict(zip(jobs, qualified_names))

    def _generation(self) -> int:
        names = files.list_child_names(self.spark, f"{self.root}/generations")
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _folder(self, generation: int) -> str:
        return f"{self.root}/generations/{generation:06d}"
