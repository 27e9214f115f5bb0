"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator. Use the result directly in `select` or `withColumn`.

    Catalyst inlines a projected expression into every filter that references it. Generator
    output is not inlined, so an expensive expression is evaluated only once per row.
    """
    return F.explode(F.array(expr))


def collect_as_literals(single_row_df: DataFrame) -> list[Column]:
    """Collect a single row as literals, which unlike subqueries allow predicate pushdown."""
    # Collect timestamps as epoch microseconds to avoid Python's local time zone conversion.
    timestamp_flags = [
        isinstance(field.dataType, TimestampType) for field in single_row_df.schema
    ]
    names = [f"value_{i}" for i in range(len(timestamp_flags))]
    encoded_cols = [
        F.unix_micros(c) if is_ts else c for c, is_ts in zip(names, timestamp_flags)
    ]
    literals = map(F.lit, single_row_df.toDF(*names).select(encoded_cols).first())
    return [
        F.timestamp_micros(c) if is_ts else c
        for c, is_ts in zip(literals, timestamp_flags)
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return all_of(
        F.expr(f"{left_alias}.`{key}` <=> {right_alias}.`{key}`") for key in join_keys
    )
