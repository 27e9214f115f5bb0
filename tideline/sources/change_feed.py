"""A bronze table stored as a change feed.

Each commit appends full images of the rows it inserts, updates or deletes. Consumers stream these
changes, and replaying them reconstructs the table at any version (see `plans.bronze`).
"""

import math
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.sources import scratch
from tideline.sources.datasets import read_stream_path, read_stream_glob
from tideline.sources.tables import APPEND, REPLACE, ParquetTable


class FeedHead(NamedTuple):
    """The latest commit version and commit timestamp of a feed."""

    version: int
    micros: int


class ChangeFeed:
    """A bronze table's commits, one directory each, continuing from an optional `seed` feed."""

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self.spark = spark
        self._table = ParquetTable(spark, path, schemas.CHANGE_FEED, seed)

    def read(
        self, first_version: int | None = None, last_version: int | None = None
    ) -> DataFrame:
        """Read the changes in an inclusive version range without scanning other commits."""
        min_version = -math.inf if first_version is None else first_version
        max_version = math.inf if last_version is None else last_version
        live_paths = self._table.live_paths()
        commits = (write for write in self._table.writes() if write.kind == APPEND)
        excluded_paths = {
            write.path
            for write in commits
            if not min_version <= write.number <= max_version
        }
        paths = [path for path in live_paths if path not in excluded_paths]
        return filter_version_range(
            self._table.read_paths(paths), first_version, last_version
        )

    def read_commit(self, version: int | None) -> DataFrame:
        """Read one commit's changes. The result is empty for None, as returned by a no-op edit."""
        return (
            self._table.read_paths([])
            if version is None
            else self.read(version, version)
        )

    def stream(self) -> DataFrame:
        """Stream all changes since the last `rewrite`, or from the first commit if there is none."""
        table = self._table
        changes_df = read_stream_glob(
            self.spark, f"{table.path}/[0-9]*/{APPEND}-*", table.schema
        )
        if table.seed:
            changes_df = read_stream_path(
                self.spark, table.seed, table.schema
            ).unionByName(changes_df)
        rewrite_versions = (
            write.number for write in table.writes() if write.kind == REPLACE
        )
        return filter_version_range(changes_df, max(rewrite_versions, default=None))

    def head(self) -> FeedHead:
        """Return the latest non-empty commit's version and timestamp, or zeros for an empty feed."""
        for path in reversed(self._table.live_paths()):
            latest_df = self._table.read_paths([path]).agg(
                F.max("_commit_version"), F.unix_micros(F.max("_commit_timestamp"))
            )
            head = FeedHead(*latest_df.first())
            if head.version is not None:
                return head
        return FeedHead(0, 0)

    def insert(self, df: DataFrame, write_id: str) -> int:
        """Commit bronze rows as inserts and return the version. Idempotent per `write_id`."""
        if write := self._table.find(write_id):
            return write.number
        inserts_df = df.withColumn("_change_type", F.lit(schemas.INSERT))
        return self._commit(
            inserts_df, write_id, self._table.next_number(), self.head()
        )

    def edit(
        self, operation: str, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> int | None:
        """Commit the bronze rows with `_change_type` that `compute_changes` derives from the feed.

        Returns the commit version, or None if there are no changes. Fails without modifying the
        feed if there is a concurrent commit.
        """
        next_number = self._table.next_number()
        head = self.head()
        with scratch.scope(self.spark):
            changes_df = scratch.materialize(compute_changes(self.read()))
            if changes_df.isEmpty():
                return None
            return self._commit(
                changes_df, f"{operation}-{uuid.uuid4().hex}", next_number, head
            )

    def rewrite(
        self, operation: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the feed's history with `transform`, without emitting changes to consumers.

        Existing consumers must be caught up. Consumers added later start from a snapshot.
        """
        version = max(self._table.next_number(), self.head().version + 1)
        with scratch.scope(self.spark):
            self._table.publish(
                transform(self.read()), REPLACE, f"{operation}-{version}", version
            )

    def superseded_paths(self) -> list[str]:
        """Return the directories superseded by rewrites."""
        return self._table.superseded_paths()

    def _commit(
        self, changes_df: DataFrame, write_id: str, next_number: int, head: FeedHead
    ) -> int:
        # Keep versions and timestamps strictly increasing, even if the local clock is behind.
        version = max(head.version + 1, next_number)
        micros = max(time.time_ns() // 1000, head.micros + 1)
        commit_columns = {
            "_commit_version": F.lit(version).cast("bigint"),
            "_commit_timestamp": F.timestamp_micros(F.lit(micros)),
        }
        self._table.append(changes_df.withColumns(commit_columns), write_id, version)
        return version


def filter_version_range(
    changes_df: DataFrame,
    first_version: int | None = None,
    last_version: int | None = None,
) -> DataFrame:
    """Filter changes to an inclusive version range. Neither bound has to exist in the feed."""
    if first_version is not None:
        changes_df = changes_df.where(F.col("_commit_version") >= first_version)
    if last_version is not None:
        changes_df = changes_df.where(F.col("_commit_version") <= last_version)
    return changes_df


def filter_change_types(changes_df: DataFrame, *change_types: str) -> DataFrame:
    """Filter changes to the given change types."""
    return changes_df.where(F.col("_change_type").isin(*change_types))
