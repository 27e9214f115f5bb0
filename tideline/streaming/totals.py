"""Running aggregates over an entire stream, stored in a table instead of the state store.

A streaming aggregation without a watermark keeps every group in its state store indefinitely, and
one with a watermark drops late rows. Here each batch is aggregated separately and merged with only
the stored rows for its groups, so late rows are never dropped and no state accumulates in memory.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline.sources.keyed import KeyedTable
from tideline.sources.scratch import materialize
from tideline.sources.tables import to_nullable_schema


class RunningTotals:
    """Aggregate table with one row per group, keyed by the `schema` columns not in `measures`.

    Each measure needs a function that can re-aggregate its own results: `sum`, `min` or `max`.
    `order_by` is a grouping column in which each batch covers a narrow range of values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        measures: Mapping[str, Callable[[str], Column]],
        order_by: str | None = None,
    ):
        schema = to_nullable_schema(schema)
        self.measures = measures
        group_keys = [name for name in schema.names if name not in measures]
        self.table = KeyedTable(spark, path, schema, group_keys, order_by)

    def read(self) -> DataFrame:
        """Return the totals across all batches processed so far."""
        return self.table.read()

    def add(self, batch_df: DataFrame, write_id: str) -> None:
        """Aggregate a batch and merge it into the totals. It must have the table's columns."""
        if self.table.has(write_id):
            return
        totals = self._aggregate(batch_df)
        if not self.table.is_new():
            totals = materialize(totals)
            totals = self._aggregate(
                totals.unionByName(self.table.read_matching(totals))
            )
        self.table.upsert(totals, write_id)

    def _aggregate(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return df.groupBy(*self.table.keys).agg(*agg_exprs)
