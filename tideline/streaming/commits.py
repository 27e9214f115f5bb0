"""Consume a change feed in complete commits, for targets that must never see a partial commit.

A micro-batch is a set of files and may contain only part of a commit. The stream is therefore used
only to find the latest commit version; commits up to it are then read in full by version range.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.sources import files, scratch
from tideline.sources.change_feed import ChangeFeed, filter_version_range
from tideline.streaming.flows import Target, run_flow

COMMITS_PER_BATCH = 1000


class _CommitBatch(NamedTuple):
    """An inclusive range of commit versions written as one batch."""

    first_version: int
    last_version: int

    @property
    def write_id(self) -> str:
        return f"{self.first_version}..{self.last_version}"


def consume_commits(
    change_feed: ChangeFeed,
    progress_dir: str,
    write: Callable[[DataFrame, str], object],
    last_version: int | None = None,
    commits_per_step: int = COMMITS_PER_BATCH,
) -> None:
    """Process new commits in order and exactly once, up to `last_version` if given.

    `write` follows the `Target.write` contract. Each batch is recorded in `progress_dir` before it
    is written, so an interrupted batch is retried with the same commits and the same write ID.
    """
    spark = change_feed.spark

    def write_commit_batch(commit_batch: _CommitBatch) -> None:
        marker_dir = f"{progress_dir}/steps/{commit_batch.write_id}"
        if not files.exists(spark, f"{marker_dir}/delivered"):
            files.make_folder(spark, marker_dir)
            with scratch.scope(spark):
                write(change_feed.read(*commit_batch), commit_batch.write_id)
            files.make_folder(spark, f"{marker_dir}/delivered")

    def process_pending_commits(batch_df: DataFrame, _: str) -> None:
        max_version = batch_df.agg(F.max("_commit_version")).first()[0]
        markers = files.list_child_names(spark, f"{progress_dir}/steps")
        commit_batch = max(
            (_CommitBatch(*map(int, name.split(".."))) for name in markers),
            default=None,
        )
        if commit_batch:
            write_commit_batch(commit_batch)
        while not commit_batch or commit_batch.last_version < max_version:
            pending = change_feed.read(
                commit_batch and commit_batch.last_version + 1, max_version
            ).select("_commit_version")
            versions = (
                pending.distinct().orderBy("_commit_version").take(commits_per_step)
            )
            commit_batch = _CommitBatch(versions[0][0], versions[-1][0])
            write_commit_batch(commit_batch)

    # A bounded run skips later commits but marks their files as seen, so it needs its own checkpoint.
    checkpoint_dir = (
        progress_dir if last_version is None else f"{progress_dir}/up-to-{last_version}"
    )
    version_stream = filter_version_range(
        change_feed.stream(), None, last_version
    ).select("_commit_version")
    run_flow(version_stream, checkpoint_dir, Target(process_pending_commits))
