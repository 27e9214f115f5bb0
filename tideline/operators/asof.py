"""As-of (point-in-time) join, which Spark doesn't provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import all_of
from tideline.operators.grouping import union_by_name
from tideline.operators.timeline import Timeline, nearest_non_null


def asof_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    state_order: Sequence[str],
    name: str = "state",
) -> DataFrame:
    """Join each distinct fact to its key's latest state at or before `fact_time`, as struct `name`.

    States are sorted by `state_order`, whose first column is their timestamp. Both inputs are
    unioned into one timeline, so a key with m facts and n states costs m + n rows, not m * n pairs.
    """
    fact_value_cols = [
        column for column in facts.columns if column not in (*keys, fact_time)
    ]
    state_value_cols = [
        column for column in states.columns if column not in (*keys, *state_order)
    ]
    has_key_and_time = all_of(
        F.col(column).isNotNull() for column in (*keys, state_order[0])
    )
    combined_df = union_by_name(
        facts.select(*keys, fact_time, F.struct(*fact_value_cols).alias("_fact")),
        states.where(has_key_and_time).select(
            *keys,
            F.col(state_order[0]).alias(fact_time),
            F.struct(*state_order, *state_value_cols).alias("_state"),
        ),
    )
    # States have a null `_fact`, so they sort before facts with the same timestamp.
    return (
        Timeline.of(combined_df, keys, [fact_time, "_fact"])
        .collapse(F.max("_state").alias("_state"))
        .look_back(**{name: nearest_non_null(F.col("_state"))})
        .rows.where(F.col("_fact").isNotNull())
        .select(*keys, fact_time, "_fact.*", name)
        .select(*facts.columns, name)
    )
