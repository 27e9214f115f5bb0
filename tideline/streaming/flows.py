"""Flows: streaming queries that process all available data, write it to tables and stop."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tideline.concurrency import run_concurrently
from tideline.sources import scratch

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A sink that a flow writes to.

    Attributes:
        write: Takes a batch and its write ID. Must be idempotent: a repeated ID is a no-op.
        select: Applies this target's row-level filters and projections.
        rereads: Whether `write` reads its batch several times, which makes caching worthwhile.
    """

    write: Callable[[DataFrame, str], object]
    select: Callable[[DataFrame], DataFrame] = lambda df: df
    rereads: bool = False


def run_flow(stream: DataFrame, progress: str, target: Target) -> None:
    """Write all available data to `target` exactly once, resuming from the checkpoint in `progress`.

    On restart, Spark replays the uncommitted batch, and the target skips it if already written.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        start_time = time.monotonic()
        if batch_df.isEmpty():
            return
        # Batch IDs reset with every new checkpoint, so add the query ID to keep write IDs unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch.scope(spark):
            target.write(batch_df, f"{query_id}.{batch_id}")
        _log.info(
            "%s: batch %d took %.1f s",
            progress,
            batch_id,
            time.monotonic() - start_time,
        )

    query = (
        target.select(stream)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{progress}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def fan_out(batch_df: DataFrame, write_id: str, targets: Sequence[Target]) -> None:
    """Compute and cache a batch once, then write it to all `targets` concurrently."""
    # Caching one struct is several times faster than separate columns, which Spark tries to encode.
    # DISK_ONLY leaves the heap free for the writers, and lost blocks are recomputed.
    cached_df = batch_df.selectExpr("struct(*) AS row").persist(StorageLevel.DISK_ONLY)
    try:
        cached_df.count()
        shared_df = cached_df.select("row.*")
        writes = (
            partial(target.write, target.select(shared_df), write_id)
            for target in targets
        )
        run_concurrently(batch_df.sparkSession, writes)
    finally:
        cached_df.unpersist()
