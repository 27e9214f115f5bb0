"""Data skew handling: balance tasks when one key or file holds a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import settings
from tideline.sources import files, scratch

# Work is planned in slices of the input: several per task, each with a target sample count.
SLICES_PER_TASK = 16
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20

# Maximum number of output partitions per scan task, which limits the number of output files.
MAX_REPARTITION_FACTOR = 8


def repartition_scan(
    scan: DataFrame, partition_col: str = "record_offset"
) -> DataFrame:
    """Repartition a scan with low parallelism before expensive per-row work such as parsing.

    A Parquet row group is read by a single task, so a small input can leave most cores idle. Only
    then is it repartitioned by `partition_col`; a large input is neither measured nor shuffled.
    """
    tasks = scan.rdd.getNumPartitions()
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if cores / 2 < tasks <= cores * 2:
        # Spark creates a split per core even if no row group starts in it, so some may be empty.
        tasks = scan.select(F.spark_partition_id()).distinct().count()
    return (
        scan.repartition(min(cores, tasks * MAX_REPARTITION_FACTOR), partition_col)
        if 0 < tasks <= cores / 2
        else scan
    )


def sample_for_skew(rows: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice of `rows`, up to about a million in total.

    Return None if the input is small enough for a single task. A slice is at least 1% of that
    threshold. The sample only affects how work is partitioned, never the results.
    """
    row_count = rows.count()
    small_input_rows = settings.small_input_rows(rows.sparkSession)
    if row_count <= small_input_rows:
        return None
    num_slices = min(
        SLICES_PER_TASK * settings.shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    rows_per_slice = max(row_count / num_slices, small_input_rows / 100)
    return rows.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)


class LookupTable:
    """A table with at most one row per join key, for joining to large, skewed inputs.

    The table is materialized once and broadcast if it fits the session's broadcast limit.
    Otherwise only the rows for the input's hot keys (at most one per slice) are broadcast, and the
    remaining keys use a shuffle join. In both cases, input rows with a hot key are not shuffled.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        path = scratch.new_scratch_path(spark, "lookup")
        self.keys = list(keys)
        self.rows = scratch.materialize(rows, path)
        self.is_small = files.size_bytes(spark, path) <= settings.broadcast_limit_bytes(
            spark
        )

    def prepare(self, facts: DataFrame) -> DataFrame:
        """Materialize expensive `facts` if the lookup is large, as `join_to` then rereads them."""
        return facts if self.is_small else scratch.materialize(facts)

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the lookup on its keys with an inner, left, left_semi or left_anti join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup can't be joined with {how!r}")
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        hot_hashes = self._hot_hashes(facts)
        if not hot_hashes:
            return facts.join(self.rows, self.keys, how)
        is_hot = self._key_hash().isin(hot_hashes)
        hot_df = facts.where(is_hot).join(
            F.broadcast(self.rows.where(is_hot)), self.keys, how
        )
        return hot_df.unionByName(facts.where(~is_hot).join(self.rows, self.keys, how))

    def _key_hash(self) -> Column:
        # Cast to the lookup's key types, since equal numbers of different types hash differently.
        return F.xxhash64(
            *[F.col(k).try_cast(self.rows.schema[k].dataType) for k in self.keys]
        )

    def _hot_hashes(self, facts: DataFrame) -> list[int]:
        sample_df = sample_for_skew(facts.select(self._key_hash().alias("hash")))
        if sample_df is None:
            return []
        hot_counts = (
            sample_df.groupBy("hash").count().where(F.col("count") >= SAMPLES_PER_SLICE)
        )
        return [row["hash"] for row in hot_counts.collect()]
