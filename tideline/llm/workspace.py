"""Scratch space for multi-step operators, with cleanup of shuffle files and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tideline.sources import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes results, and delete intermediate tables on exit.

    Every step in the block writes a table to the shared directory, so neither later steps nor
    failure recovery need its shuffle files, and Spark is configured to delete them immediately.
    """
    results_dir = scratch.new_scratch_path(spark, "result")
    result_ids = count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch.scope(spark):
            yield lambda df: scratch.materialize(
                df, f"{results_dir}/{next(result_ids)}"
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
