"""Global row numbers and running totals, without moving the table into a single partition.

Rows are range-partitioned and sorted. Each partition computes local values, then adds the total of
the preceding partitions as an offset. A checkpoint pins the partition boundaries, which could
change if the sort were recomputed.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A sorted, numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, *order_by: Column, output_col: str = "position"
) -> NumberedRows:
    """Sort `df` and assign consecutive row numbers starting at 1."""
    partitioned_df = _range_partition(df, *order_by)
    partition_offset, row_count = _compute_partition_offsets(partitioned_df, F.lit(1))
    position = partition_offset + F.col("_row") + 1
    return NumberedRows(
        partitioned_df.select(position.alias(output_col), *df.columns), row_count
    )


def with_running_total(
    df: DataFrame, output_col: str, value: Column, *order_by: Column
) -> DataFrame:
    """Add the running total of the integer column `value`, including the current row."""
    partitioned_df = _range_partition(df, *order_by)
    value = F.zeroifnull(value)
    partition_offset, _ = _compute_partition_offsets(partitioned_df, value)
    local_total = F.sum(value).over(Window.partitionBy("_range").orderBy("_row"))
    return partitioned_df.select(
        *df.columns, (partition_offset + local_total).alias(output_col)
    )


def _range_partition(df: DataFrame, *order_by: Column) -> DataFrame:
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    position_cols = {"_range": F.spark_partition_id(), "_row": row_index}
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def _compute_partition_offsets(
    partitioned_df: DataFrame, value: Column
) -> tuple[Column, int]:
    """Return the sum of `value` over each row's preceding partitions, and the grand total."""
    sums = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    totals = list(
        accumulate((sums.get(n, 0) for n in range(max(sums, default=0) + 1)), initial=0)
    )
    return (
        F.expr(f"array({', '.join(f'{total}L' for total in totals)})[_range]"),
        totals[-1],
    )
