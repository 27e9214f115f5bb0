"""Tests that keyed tables keep the latest row per key and small upserts stay cheap at scale."""

import pytest

from tests.rows import create_df, values
from tests.work import measured
from tideline.sources.keyed import KeyedTable

SCHEMA = "key string, value int"
NUM_ROWS = 50_000


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_compaction_preserves_upserts_and_deletes(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_upserts=2)
    steps = [
        (["a", "b", None], []),
        (["a"], ["b"]),
        ([None], []),
        (["b"], ["a"]),
        ([], [None]),
    ]
    expected = {}
    for step, (upserted_keys, deleted_keys) in enumerate(steps):
        previous = dict(expected)
        expected = {
            key: value for key, value in previous.items() if key not in deleted_keys
        }
        upserts = dict.fromkeys(upserted_keys, step)
        expected.update(upserts)
        deletes_df = create_df(spark, "key string", [(key,) for key in deleted_keys])
        table.upsert(
            create_df(spark, SCHEMA, upserts.items()), f"step-{step}", deletes_df
        )
        assert values(table.read()) == values(
            create_df(spark, SCHEMA, expected.items())
        )
        assert (
            dict(values(table.read(table.storage.find(f"step-{step}").number)))
            == previous
        )
    assert len(table.storage.live_paths()) <= 3


@pytest.fixture
def large(strained, tmp_path):
    table = KeyedTable(
        strained, str(tmp_path), "key long, value string", ["key"], max_upserts=2
    )
    table.upsert(
        strained.range(NUM_ROWS).selectExpr("id AS key", "md5(string(id)) AS value"),
        "load",
    )
    return table


def upsert_keys(table, value_expr, keys):
    df = table.spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"{value_expr} AS value"
    )
    table.upsert(df, f"keys-{keys.start}-{keys.stop}")


def test_small_batches_do_not_shuffle_or_rewrite_base(strained, large):
    (base_path,) = large.storage.live_paths()
    with measured(strained) as metrics:
        for step in range(4):
            upsert_keys(large, f"'step {step}'", range(step, step + 2))
        matched_rows = values(large.read_matching(strained.range(3, 5).toDF("key")))
        assert len(values(large.read())) == NUM_ROWS
    assert matched_rows == [(3, "step 3"), (4, "step 3")]
    assert metrics.rows_shuffled < 100
    assert (
        large.storage.live_paths()[0] == base_path
        and len(large.storage.live_paths()) == 3
    )


def test_base_is_rewritten_when_upserts_reach_size_ratio(large):
    upsert_keys(large, "sha1(string(id))", range(NUM_ROWS // 2, NUM_ROWS + 1))
    assert len(large.storage.live_paths()) == 1
    assert values(large.read(), "count(*)", "count_if(length(value) = 40)") == [
        (50_001, 25_001)
    ]


def test_batch_key_range_is_pushed_down_to_sorted_table_scan(
    strained, tmp_path, capsys
):
    table = KeyedTable(strained, str(tmp_path), "key long", ["key"], order_by="key")
    table.upsert(create_df(strained, "key long", [(None,), *zip(range(100))]), "load")
    matched_df = table.read_matching(
        create_df(strained, "key long", [(None,), (40,), (42,)])
    )
    assert values(matched_df) == [None, 40, 42]
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(key,40),LessThanOrEqual(key,42)" in capsys.readouterr().out
    )
