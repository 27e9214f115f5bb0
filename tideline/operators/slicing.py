"""Split the sorted rows of hot keys into similarly sized slices, using sampled split points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators import skew

IS_SPLIT = "_is_cut"
SLICE = "_slice"
EDGE = "_edge"

# Values of `EDGE`. A row at a split point is duplicated to close one slice and open the next.
INSIDE, CLOSES, OPENS = range(3)


@dataclass(frozen=True)
class SplitPoints:
    """Sorted slice upper bounds for each key with enough rows to fill at least one slice.

    Attributes:
        meet_a_heap: Whether at least a slice's worth of rows tie on one sort position, and so
            can't be split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    by_key: DataFrame
    most_per_key: int
    meet_a_heap: bool

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the `IS_SPLIT`, `SLICE` and `EDGE` columns. Keys without split points get slice 0."""
        join_condition = F.struct(*self.keys) == F.col("_cut_key")
        df = df.join(F.broadcast(self.by_key), join_condition, "left").withColumns(
            {
                IS_SPLIT: F.expr("_cuts IS NOT NULL"),
                "_at": F.struct(*self.order),
                "_below": F.lit(0),
            }
        )
        # Count the split points below each row by binary search, unrolled to stay within codegen.
        for bit in reversed(range(self.most_per_key.bit_length())):
            step = f"if(get(_cuts, _below + {2**bit - 1}) < _at, {2**bit}, 0)"
            df = df.withColumn("_below", F.expr(f"_below + {step}"))
        edge_by_slice = f"""if(
            get(_cuts, _below) = _at,
            map(_below, {CLOSES}, _below + 1, {OPENS}),
            map(_below, {INSIDE})
        )"""
        sliced_df = df.selectExpr("*", f"explode({edge_by_slice}) AS ({SLICE}, {EDGE})")
        return sliced_df.drop("_cut_key", "_cuts", "_at", "_below")


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SplitPoints | None:
    """Return split points for the hot keys of `df`, or None if there are no hot keys."""
    key = F.struct(*keys).alias("_cut_key")
    position = F.struct(*order_by).alias("position")
    sample_df = skew.sample_for_skew(df.select(key, position))
    step = skew.SAMPLES_PER_SLICE
    if sample_df is None:
        return None
    splits_df = (
        sample_df.groupBy("_cut_key")
        .agg(F.sort_array(F.collect_list("position")).alias("probes"))
        .selectExpr(
            "_cut_key", f"filter(probes, (probe, n) -> (n + 1) % {step} = 0) AS ends"
        )
        .where("size(ends) > 0")
        .selectExpr(
            "_cut_key",
            "filter(ends, (probe, n) -> NOT probe <=> get(ends, n - 1)) AS _cuts",
            "size(_cuts) AS cut_count",
            "cut_count < size(ends) AS has_heap",
        )
    )
    # Collect the split points (at most one per slice) so that every consumer sees the same values.
    splits_table = splits_df.toArrow()
    if not splits_table.num_rows:
        return None
    by_key = df.sparkSession.createDataFrame(splits_table, splits_df.schema).select(
        "_cut_key", "_cuts"
    )
    split_counts = splits_table["cut_count"].to_pylist()
    has_duplicates = splits_table["has_heap"].to_pylist()
    return SplitPoints(keys, order_by, by_key, max(split_counts), any(has_duplicates))
