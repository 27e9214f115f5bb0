"""Compare sketch estimates with exact results, on inputs that exceed the sketches' capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tests.rows import create_df, values
from tideline.plans.monitoring import queries, sketches


def test_distinct_user_estimates_are_within_five_percent(spark):
    user_counts = {0: 6000, 1: 10, 6: 3000, 7: 1, 20: 1}
    messages_df = create_df(spark, "day int, size int", user_counts.items()).selectExpr(
        "*", "explode(sequence(0, 10 * size - 1)) AS id"
    )
    changes_df = messages_df.selectExpr(
        "if(id % size = 0, '', string(day * 900 + id % size)) AS sender",
        "to_json(named_struct('user_id', sender)) AS value_str",
        "timestamp_seconds(day * 86400 + id) AS record_ts",
        "'insert' AS _change_type",
    )
    users = {
        day: {day * 900 + n if n else "" for n in range(size)}
        for day, size in user_counts.items()
    }
    estimates = values(sketches.estimate_distinct_users(changes_df))
    assert [row[:2] for row in estimates] == [
        (date(1970, 1, 1 + d), 10 * user_counts[d]) for d in user_counts
    ]
    for day, (_, _, daily_estimate, weekly_estimate) in zip(user_counts, estimates):
        weekly_users = set().union(
            *(users[d] for d in user_counts if day - 7 < d <= day)
        )
        assert daily_estimate == pytest.approx(len(users[day]), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05)


def test_latency_percentiles_are_observed_values_within_rank_error(spark):
    num_rows = 50_000
    changes_df = spark.range(0, num_rows, 1, 7).selectExpr(
        "timestamp_millis(100 - id * id % 99991) AS record_ts",
        "timestamp_millis(0) AS ingest_time",
        "'insert' AS _change_type",
    )
    latencies = sorted(n * n % 99991 - 100 for n in range(num_rows))
    ((day, count, min_ms, max_ms, *estimates),) = values(
        sketches.estimate_latency_percentiles(changes_df)
    )
    assert (day, count, min_ms, max_ms) == (
        date(1970, 1, 1),
        num_rows,
        latencies[0],
        latencies[-1],
    )
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        min_rank = bisect_left(latencies, estimate) + 1
        max_rank = bisect_right(latencies, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - 0.005 * num_rows
            <= quantile * num_rows
            <= max_rank + 0.005 * num_rows
        )


def test_hot_keys_account_for_at_least_one_percent_of_keyed_rows(spark):
    key_expr = """CASE
        WHEN id % 1000 < 330 THEN X'FF00' WHEN id % 1000 < 339 THEN X''
        WHEN id % 1000 < 343 THEN X'01' WHEN id % 1000 < 900 THEN binary(string(id))
    END AS record_key"""
    records_df = spark.range(0, 100_000, 1, 7).selectExpr("'busy' AS topic", key_expr)
    exact_counts = Counter(values(records_df, "record_key"))
    null_key_df = spark.range(5).selectExpr(
        "'keyless' AS topic", "binary(NULL) AS record_key"
    )
    hot_keys = values(sketches.find_hot_keys(records_df.union(null_key_df)))
    assert [row[:2] for row in hot_keys] == [("busy", b""), ("busy", b"\xff\x00")]
    for _, hot_key, estimate, keyed_rows in hot_keys:
        assert keyed_rows == 90_000
        assert estimate == pytest.approx(exact_counts[hot_key], abs=0.005 * keyed_rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_users,
        queries.approx_latency_percentiles,
        queries.approx_hot_keys,
    ],
)
def test_approx_queries_handle_edge_cases_and_empty_input(
    spark, awkward_dir, folder, query
):
    assert (
        values(query(spark, awkward_dir).dropna())
        == values(query(spark, awkward_dir))
        != []
    )
    assert query(spark, folder.path).isEmpty()
