"""Merge-on-read tables with one row per key. Per-batch cost scales with batch size, not table size.

A table consists of a base and subsequent upserts. A base too large to broadcast is bucketed by key,
so lookups and reads don't shuffle it. Small upserts are compacted together. The base is rewritten
only when they reach a set fraction of its size, which keeps the total work linear.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tideline import settings
from tideline.functions.columns import collect_as_literals
from tideline.sources import buckets, files, scratch
from tideline.sources.tables import COMPACT, REPLACE, ParquetTable, to_nullable_schema

REWRITE_THRESHOLD = 0.2
BUCKET_BYTES = 128 * 2**20
# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

# A struct of the key columns, used as a null-safe join key. Stored only in a bucketed base.
_KEY = "_key"
_ORDER = "_order"


class KeyedTable:
    """A table whose upserts write only the changed rows. Key comparison is null-safe.

    Args:
        order_by: A column or expression that batches can range-filter on, such as a timestamp.
            The base is sorted by it to enable data skipping.
        max_upserts: Maximum number of upserts on top of the base before they are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: str | None = None,
        max_upserts: int = 16,
    ):
        self.spark = spark
        self.schema = to_nullable_schema(schema)
        self.keys = list(keys)
        self.order_by = order_by
        self.max_upserts = max_upserts
        storage_schema = (
            StructType([*self.schema])
            .add("_write", LongType())
            .add("_removed", BooleanType())
        )
        self.storage = ParquetTable(spark, path, storage_schema)

    def has(self, write_id: str) -> bool:
        """Return whether the upsert with this write ID has been published."""
        return self.storage.find(write_id) is not None

    def is_new(self) -> bool:
        """Return whether the table has no writes yet."""
        return not self.storage.writes()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those prior to write number `before`. Filters are pushed down."""
        return self._current(self.storage.live_paths(before))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in `lookup_df`, which must not contain hot keys."""
        df = self._current(self.storage.live_paths(), lookup_df.select(self._key()))
        if self.order_by not in self.keys:
            return df
        return df.where(_within_range(lookup_df, self.order_by))

    def upsert(
        self, df: DataFrame, write_id: str, remove: DataFrame | None = None
    ) -> None:
        """Atomically upsert the rows in `df` and delete the keys in `remove`."""
        if self.has(write_id):
            return
        write_number = self.storage.next_number()
        changes_df = _with_write_metadata(df.select(*self.schema.names), write_number)
        if remove is not None:
            tombstones_df = _with_write_metadata(
                remove.select(*self.keys), write_number, removed=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.storage.append(changes_df, write_id, write_number)
        self._tidy()

    def rewrite(
        self, operation: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the current rows and write the result as the new base."""
        write_number = self.storage.next_number()
        paths = self.storage.live_paths()
        total_bytes = sum(files.size_bytes(self.spark, path) for path in paths)

        def write_base(df: DataFrame, output_dir: str) -> None:
            if not self._is_large(total_bytes):
                return df.coalesce(1).write.parquet(output_dir)
            parallelism = self.spark.sparkContext.defaultParallelism
            num_buckets = min(
                max(math.ceil(total_bytes / BUCKET_BYTES), parallelism), MAX_BUCKETS
            )
            keyed_df = df.select(
                "*", self._key(), F.expr(self.order_by or "0").alias(_ORDER)
            )
            buckets.write_bucketed(keyed_df, output_dir, _KEY, num_buckets, _ORDER)

        with scratch.scope(self.spark):
            df = _with_write_metadata(transform(self._current(paths)), 0)
            self.storage.publish(
                df, REPLACE, f"{operation}-{write_number}", write_number, write_base
            )

    def compact(self) -> None:
        """Merge all upserts into the base so that reads become a plain scan."""
        if len(self.storage.live_paths()) > 1:
            self.rewrite("compaction", lambda df: df)

    def superseded_paths(self) -> list[str]:
        """Return the superseded directories that a retention policy may expire."""
        return self.storage.superseded_paths()

    def _tidy(self) -> None:
        write_number = self.storage.next_number()
        base_path, *upsert_paths = self.storage.live_paths()
        base_size, *upsert_sizes = (
            files.size_bytes(self.spark, path) for path in (base_path, *upsert_paths)
        )
        threshold_reached = sum(upsert_sizes) >= REWRITE_THRESHOLD * base_size
        if self._is_large(base_size + sum(upsert_sizes)):
            needs_rewrite = threshold_reached or not buckets.get_bucket_count(
                self.spark, base_path
            )
        else:
            needs_rewrite = threshold_reached and len(upsert_paths) > self.max_upserts
        if needs_rewrite:
            self.rewrite("compaction", lambda df: df)
        elif len(upsert_paths) > self.max_upserts:
            compacted_df = _deduplicate_upserts(self._with_key(upsert_paths)).hint(
                "rebalance"
            )
            self.storage.publish(
                compacted_df, COMPACT, f"fold-{write_number}", write_number
            )

    def _current(
        self, paths: Sequence[str], lookup_df: DataFrame | None = None
    ) -> DataFrame:
        num_buckets = buckets.get_bucket_count(self.spark, paths[0]) if paths else None

        def filter_by_keys(
            df: DataFrame, keys: DataFrame | None, how: str
        ) -> DataFrame:
            if keys is None:
                return df
            # Use a hash join to avoid sorting the buckets.
            return df.join(
                keys.hint("shuffle_hash") if num_buckets else keys, _KEY, how
            )

        df = filter_by_keys(self._with_key(paths[:1], num_buckets), lookup_df, "semi")
        if len(paths) > 1:
            upserts_df = self._with_key(paths[1:])
            upserts_df = (
                upserts_df
                if lookup_df is None
                else upserts_df.join(lookup_df, _KEY, "semi")
            )
            df = filter_by_keys(df, upserts_df.select(_KEY), "anti")
            df = df.unionByName(
                _deduplicate_upserts(upserts_df) if len(paths) > 2 else upserts_df
            )
        return df.where("NOT _removed").select(*self.schema.names)

    def _with_key(
        self, paths: Sequence[str], num_buckets: int | None = None
    ) -> DataFrame:
        if not num_buckets:
            return self.storage.read_paths(paths).select("*", self._key())
        key_type = StructType([self.schema[key] for key in self.keys]).simpleString()
        schema = StructType(
            [*self.storage.schema, *to_nullable_schema(f"{_KEY} {key_type}")]
        )
        return buckets.read_bucketed(self.spark, paths[0], schema, _KEY, num_buckets)

    def _key(self) -> Column:
        key_cols = [
            F.col(key).cast(self.schema[key].dataType).alias(key) for key in self.keys
        ]
        return F.struct(*key_cols).alias(_KEY)

    def _is_large(self, size_bytes: int) -> bool:
        return size_bytes > settings.broadcast_limit_bytes(self.spark)


def _with_write_metadata(
    df: DataFrame, write_number: int, removed: bool = False
) -> DataFrame:
    return df.withColumns({"_write": F.lit(write_number), "_removed": F.lit(removed)})


def _deduplicate_upserts(df: DataFrame) -> DataFrame:
    later_df = df.selectExpr(f"{_KEY} AS _later_key", "_write AS _later_write")
    return df.join(
        later_df, F.expr(f"_later_key = {_KEY} AND _later_write > _write"), "anti"
    )


def _within_range(lookup_df: DataFrame, col_name: str) -> Column:
    low, high = collect_as_literals(lookup_df.agg(F.min(col_name), F.max(col_name)))
    return F.col(col_name).isNull() | F.col(col_name).between(low, high)
