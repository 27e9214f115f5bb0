"""Skew-aware window functions that spread each hot key across multiple tasks.

`Window.partitionBy(key)` sorts all rows of a key in one task. A `Timeline` instead splits hot keys
into slices of consecutive rows and evaluates windows per slice, so rows are still shuffled once.

Adjacent slices initially overlap by one row, which is enough for `with_previous` or `with_next`.
Running aggregates that span slices also use one summary row per slice. There are at most two
summary rows per target-sized chunk of the input, so they can be broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import null_safe_join_condition
from tideline.operators.slicing import (
    CLOSES,
    EDGE,
    IS_SPLIT,
    OPENS,
    SLICE,
    find_split_points,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows; null if there are none.

    Attributes:
        fold: The aggregate function to apply; None selects the nearest non-null value.
        merge: Combines the partial result for nearer rows with that for farther rows.
    """

    value: Column
    fold: Callable[[Column], Column] | None
    merge: Callable[[Column, Column], Column]

    def over(self, keys: Sequence[str], order: Sequence[str], ahead: bool) -> Column:
        """Return the running aggregate as a regular window expression."""
        # Spark recomputes a frame of following rows for each row, so the order is reversed instead.
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if ahead else F.asc, order)
        )
        agg_expr = (
            self.fold(self.value) if self.fold else F.last(self.value, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, order: Sequence[str], ahead: bool) -> Column:
        """Return the partial aggregate that a whole slice contributes to other slices."""
        if self.fold:
            return self.fold(self.value)
        sort_key = F.when(self.value.isNotNull(), F.struct(*order))
        return (F.min_by if ahead else F.max_by)(self.value, sort_key)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the nearest non-null value."""
    return RunningAggregate(value, None, F.coalesce)


def running_max(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the maximum value."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by the `order` columns, ascending with nulls first.

    Window operations require rows to be unique on `keys` and `order`. Use `distinct` or `collapse`
    to deduplicate them first.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool = False
    overlaps: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a timeline from `df`, splitting hot keys into slices.

        `df` is read more than once, so materialize it first if it is expensive or nondeterministic.
        """
        split_points = find_split_points(df, keys, order)
        if split_points is None:
            return cls(df.repartition(*keys), keys, order)
        sliced = split_points.slice(df)
        # With heavily duplicated rows, defer the first shuffle to `distinct` or `collapse` so they
        # can reduce the duplicates map-side.
        if not split_points.meet_a_heap:
            sliced = sliced.repartition(*keys, IS_SPLIT, SLICE)
        return cls(sliced, keys, order, has_cuts=True, overlaps=True)

    @property
    def rows(self) -> DataFrame:
        """The result with all added columns, excluding overlap rows and slicing columns."""
        return self._without(OPENS).sliced.drop(IS_SPLIT, SLICE)

    def distinct(self, *tie_break: str) -> "Timeline":
        """Deduplicate on `keys` and `order`, keeping the last row by `tie_break` (any if tied)."""
        window = Window.partitionBy(*self._slice_keys, *self.order)
        rank = F.row_number().over(
            window.orderBy(*map(F.desc, tie_break or self.order))
        )
        deduplicated = (
            self.sliced.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
        )
        return replace(self, sliced=deduplicated)

    def collapse(self, *aggregates: Column) -> "Timeline":
        """Aggregate rows with the same `keys` and `order` values into one row."""
        edge_columns = [EDGE] if self.overlaps else []
        grouped = self.sliced.groupBy(*self._slice_keys, *self.order, *edge_columns)
        return replace(self, sliced=grouped.agg(*aggregates))

    def with_previous(self, name: str, *columns: Column | str) -> "Timeline":
        """Add the previous row's `columns` as a struct (lag); null for each key's first row."""
        return self._with_neighbour(name, F.struct(*columns), ahead=False)

    def with_next(self, name: str, *columns: Column | str) -> "Timeline":
        """Add the next row's `columns` as a struct (lead); null for each key's last row."""
        return self._with_neighbour(name, F.struct(*columns), ahead=True)

    def look_back(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add a column for each running aggregate, computed over the key's preceding rows."""
        return self._without(OPENS)._scan(aggregates, ahead=False)

    def look_ahead(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add a column for each running aggregate, computed over the key's following rows."""
        return self._without(OPENS)._scan(aggregates, ahead=True)

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, IS_SPLIT, SLICE] if self.has_cuts else list(self.keys)

    def _without(self, edge: int) -> "Timeline":
        """Remove any overlap between slices by dropping one copy of each boundary row."""
        if not self.overlaps:
            return self
        df = self.sliced.where(F.col(EDGE) != edge).drop(EDGE)
        return replace(self, sliced=df, overlaps=False)

    def _with_neighbour(self, name: str, value: Column, ahead: bool) -> "Timeline":
        if self.has_cuts and not self.overlaps:
            return self._scan({name: nearest_non_null(value)}, ahead)
        slice_window = Window.partitionBy(*self._slice_keys).orderBy(*self.order)
        df = self.sliced.withColumn(
            name, (F.lead if ahead else F.lag)(value).over(slice_window)
        )
        return replace(self, sliced=df)._without(CLOSES if ahead else OPENS)

    def _scan(self, aggregates: dict[str, RunningAggregate], ahead: bool) -> "Timeline":
        df = self.sliced.withColumns(
            {
                name: agg.over(self._slice_keys, self.order, ahead)
                for name, agg in aggregates.items()
            }
        )
        if not self.has_cuts:
            return replace(self, sliced=df)
        cross_slice_df = F.broadcast(self._beyond_slices(aggregates, ahead)).alias(
            "beyond"
        )
        df = (
            df.alias("own")
            .join(
                cross_slice_df,
                null_safe_join_condition("own", "beyond", [*self.keys, SLICE]),
                "left",
            )
            .select("own.*", "_beyond")
        )
        merged = {
            name: agg.merge(F.col(name), F.col("_beyond")[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(merged).drop("_beyond"))

    def _beyond_slices(
        self, aggregates: dict[str, RunningAggregate], ahead: bool
    ) -> DataFrame:
        """For each slice of a split key, aggregate the key's preceding or following slices."""
        slice_summaries = (
            self.sliced.where(IS_SPLIT)
            .groupBy(*self._slice_keys)
            .agg(
                *[
                    agg.summary(self.order, ahead).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        partition_keys = [*self.keys, IS_SPLIT]
        cross_slice_aggs = [
            replace(agg, value=F.col(name))
            .over(partition_keys, [SLICE], ahead)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        return slice_summaries.select(
            *self.keys, SLICE, F.struct(*cross_slice_aggs).alias("_beyond")
        )
