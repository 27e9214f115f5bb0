"""Tests that Timeline matches window functions while splitting hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.rows import get_max_partition_rows, values
from tideline.operators.timeline import Timeline, running_max, nearest_non_null

ROWS = 6000


def make_skewed_df(spark, hot_key="-1"):
    """Build rows of which half share a hot key. Values are sparse, so some slices are all null."""
    return spark.range(ROWS).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 301) AS key",
        "nullif(id * 7919 % 6007, 0) AS place",
        "if(id % 499 < 2, id % 13 - 6, NULL) AS value",
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_scans_match_window_functions(wide, hot_key, direction):
    df = make_skewed_df(wide, hot_key)
    value_col = F.col("value")
    timeline = Timeline.of(df, ["key"], ["place"])
    scans = {"b": nearest_non_null(value_col), "c": running_max(value_col)}
    if direction == "ASC":
        scanned = timeline.with_previous("a", "place").look_back(**scans)
    else:
        scanned = timeline.with_next("a", "place").look_ahead(**scans)

    window = f"PARTITION BY key ORDER BY place {direction}"
    over_clause = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    aggregates = ["last(place)", "last(value, true)", "max(value)"]
    expected = values(
        df, "key", "place", *[f"{agg} {over_clause}" for agg in aggregates]
    )
    assert timeline.has_cuts
    assert values(scanned.rows, "key", "place", "a.place", "b", "c") == expected


def test_with_next_and_with_previous_can_be_chained(wide):
    timeline = Timeline.of(
        wide.range(ROWS).selectExpr("id >= 0 AS key", "id"), ["key"], ["id"]
    )
    result_df = timeline.with_next("after", "id").with_previous("before", "id").rows
    ids = [None, *range(ROWS), None]
    assert values(result_df, "before.id", "id", "after.id") == list(
        zip(ids, ids[1:], ids[2:])
    )


def test_keys_differing_only_in_nulls_or_raw_bytes_are_sliced_separately(wide):
    keys = ["(NULL, string(X'FF'))", "(string(X'FF'), NULL)", "(string(X'FE'), NULL)"]
    df = wide.range(ROWS).selectExpr(
        "id", f"array({', '.join(keys)})[int(id % 3)] AS key"
    )
    timeline = Timeline.of(df.select("id", "key.*"), ["col1", "col2"], ["id"])
    result_df = timeline.with_previous("before", "id").rows
    assert values(result_df, "id - before.id") == [None] * 3 + [3] * (ROWS - 3)
    assert get_max_partition_rows(result_df) < ROWS / 5


def test_hot_key_is_split_across_partitions(wide):
    timeline = Timeline.of(make_skewed_df(wide), ["key"], ["place"]).with_previous(
        "before", "place"
    )
    assert get_max_partition_rows(timeline.rows) < ROWS / 5


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(wide):
    df = wide.range(0, ROWS, 1, 8).selectExpr(
        "0 AS key", "if(id % 2 = 0, 1000, id) place", "id"
    )
    timeline = Timeline.of(df, ["key"], ["place"])
    result_df = timeline.distinct("id").with_next("after", "id").rows
    assert get_max_partition_rows(timeline.rows) < ROWS / 5
    near_duplicates_df = result_df.where("place BETWEEN 999 AND 1001")
    assert values(near_duplicates_df, "place", "after.id") == [
        (999, 5998),
        (1000, 1001),
        (1001, 1003),
    ]


def test_small_input_is_not_sliced(spark):
    assert not Timeline.of(make_skewed_df(spark), ["key"], ["place"]).has_cuts
