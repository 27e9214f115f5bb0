"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's virtual finish time is the
cumulative size of its queue up to and including it, divided by the source's target. Sorted by that
time, any contiguous range of the mix holds the sources in their target proportions, and the mix is
truncated at the budget. Both running totals are computed over range-partitioned rows, so a dominant
source is spread across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.numbering import number_rows, with_running_total
from tideline.operators.skew import LookupTable
from tideline.sources.scratch import materialize


@dataclass(frozen=True)
class MixResult:
    """The result of a mix: input `rows` with sizes, per-source `targets`, and sampled `draws`."""

    rows: DataFrame
    targets: LookupTable
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return one input row per sample, adding or replacing `epoch` (0-based) and `finish_time`.

        Training reads the rows in `finish_time` order.
        """
        return _unpacked(self.rows.join(self.draws, "row"), "epoch", "finish_time")

    def report(self) -> DataFrame:
        """Return every input row, adding or replacing `size`, `source_size`, `target` and `taken`.

        `taken` is the row's size multiplied by the number of times it was sampled.
        """
        sample_counts = self.draws.groupBy("row").count()
        rows = self.targets.join_to(self.rows).join(sample_counts, "row", "left")
        report_rows = rows.withColumn("taken", F.col("size") * F.zeroifnull("count"))
        return _unpacked(report_rows, "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole `docs` (`doc_id`, `source`) up to a total `size` of `budget`.

    `budget` defaults to the total size of the input. `weights` has a `weight` for each `source`;
    unlisted sources get weight 0. Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed to the other sources by weight. Every source ends within one of
    its documents of its target, and sampling is deterministic.

    Null is treated as a regular source. Every row is a document, even with a null or duplicate id;
    rows with the same id and size are queued in input order. A null size counts as 0, and rows of
    size 0 are never sampled.
    """
    rows = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            _source_key(),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("doc"),
        )
    )
    targets = LookupTable(
        _compute_source_targets(rows, weights, budget, max_epochs), ["queue"]
    )
    return MixResult(rows, targets, _sample_within_budget(rows, targets, seed))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources of `docs`, sorted by code point, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    ).rows
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def _source_key() -> Column:
    # Wrapping the source in a struct makes the join key null-safe.
    return F.struct("source").alias("queue")


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each queue's `source_size`, `target`, `budget` and `queue_start`.

    `queue_start` is the total size of the preceding queues.
    """
    sizes = rows.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = sizes.join(source_weights, "queue", "left").fillna({"weight": 0.0})
    sources = with_running_total(
        weighted, "queue_end", F.col("source_size"), F.col("queue")
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = max_epochs * F.col("source_size")
    share = F.col("weight") * _solve_size_per_weight(sources, cap, budget)
    return sources.select(
        "queue",
        "source_size",
        F.least(cap.cast("double"), share).alias("target"),
        F.lit(budget).alias("budget"),
        (F.col("queue_end") - F.col("source_size")).alias("queue_start"),
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: int) -> float:
    """Find the size per unit weight by water-filling until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _sample_within_budget(
    rows: DataFrame, targets: LookupTable, seed: int
) -> DataFrame:
    """Return the `row`, `epoch` and `finish_time` of each sample that fits within the budget."""
    size, target = F.col("size"), F.col("target")
    random_key = F.xxhash64(F.lit(seed), "doc.doc_id", size).alias("lot")
    eligible = rows.where(size > 0).select("row", "queue", size, random_key)
    queued = with_running_total(
        eligible, "end", size, F.col("queue"), F.col("lot"), F.col("row")
    )
    epochs = F.sequence(F.lit(0), F.ceil(target / F.col("source_size")).cast("int") - 1)
    cumulative_size = (
        F.col("epoch") * F.col("source_size") + F.col("end") - F.col("queue_start")
    )
    scheduled = (
        targets.join_to(queued)
        .where(target > 0)
        .withColumn("epoch", F.explode(epochs))
        .where(cumulative_size - size < target)
        .select(
            "row",
            "lot",
            "size",
            "budget",
            "epoch",
            (cumulative_size / target).alias("finish_time"),
        )
    )
    sort_keys = F.col("finish_time"), F.col("lot"), F.col("row")
    sampled = with_running_total(scheduled, "spent", size, *sort_keys).where(
        "spent <= budget"
    )
    return sampled.select("row", "epoch", "finish_time")


def _unpacked(rows: DataFrame, *extra_cols: str) -> DataFrame:
    doc_cols = [
        name
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *[F.col("doc")[name].alias(name) for name in doc_cols], *extra_cols
    )
