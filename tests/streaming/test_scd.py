"""Tests that incremental SCD merges match a full recompute over all changes."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.crashes import Crash, crashes_in
from tests.operators.test_cdc import CHANGES_SCHEMA, RULES
from tests.rows import create_df, values
from tests.work import measured
from tideline.operators import cdc
from tideline.sources.tables import to_nullable_schema
from tideline.streaming.scd import Scd1Table, Scd2Table

VERSION_COLUMNS = ("key", "value", "start_at.*", "end_at.*")


def generate_random_batches(seed):
    """Generate overlapping batches of changes with sequence ties, late arrivals and key skew."""
    rng = random.Random(seed)
    keys = "aaaaabcde"
    change_types = ["set", "set", "delete"]
    changes = [
        (
            rng.choice(keys),
            rng.randrange(12),
            rng.randrange(3),
            rng.choice(change_types),
            str(n),
        )
        for n in range(150)
    ]
    batches = [rng.sample(changes, 60) for _ in range(3)]
    rng.choice(batches).append((None, 9, 1, "truncate", None))
    return batches


@pytest.mark.parametrize("seed", [0, 1])
def test_incremental_merge_matches_full_recompute(strained, tmp_path, seed):
    current = Scd1Table(
        strained, f"{tmp_path}/current", to_nullable_schema(CHANGES_SCHEMA), RULES
    )
    history = Scd2Table(
        strained, f"{tmp_path}/history", to_nullable_schema(CHANGES_SCHEMA), RULES
    )
    batches = generate_random_batches(seed)
    for batch_id, batch in enumerate(batches):
        for table in (current, history):
            table.merge(create_df(strained, CHANGES_SCHEMA, batch), f"batch-{batch_id}")
    changes_df = create_df(strained, CHANGES_SCHEMA, sum(batches, []))
    assert values(current.read()) == values(cdc.apply_scd1(changes_df, RULES))
    assert values(history.read(), *VERSION_COLUMNS) == values(
        cdc.apply_scd2(changes_df, RULES), *VERSION_COLUMNS
    )


def test_change_feeds_match_per_commit_diffs_regardless_of_batching(
    spark, strained, tmp_path
):
    config = replace(RULES, tie_break=["value", "version"])
    rng = random.Random(0)
    schema = to_nullable_schema(f"{CHANGES_SCHEMA}, version int")
    changes = [
        (*row, rng.choice([1, 2, 3, 5, 6, 9]))
        for row in sum(generate_random_batches(0), [])
    ]
    changes_df = create_df(strained, schema, changes)
    reference_df = create_df(spark, schema, changes)
    for table_cls, apply_scd, keys in (
        (Scd1Table, cdc.apply_scd1, ["key"]),
        (Scd2Table, cdc.apply_scd2, ["key", "start_at"]),
    ):
        table = table_cls(
            strained,
            f"{tmp_path}/{table_cls.__name__}",
            schema,
            config,
            version_by="version",
        )
        for first, last in ((1, 1), (2, 9)):
            table.merge(
                changes_df.where(F.col("version").between(first, last)), f"up-to-{last}"
            )
        for version in (1, 3, 9):
            snapshots = [
                apply_scd(reference_df.where(f"version {op} {version}"), config)
                for op in ("<", "<=")
            ]
            expected = cdc.diff_snapshots(*snapshots, keys).collect()
            actual_df = table.feed.read().where(f"_commit_version = {version}")
            assert Counter(actual_df.drop("_commit_version").collect()) == Counter(
                expected
            )


@pytest.fixture
def history(strained, tmp_path):
    """Return an SCD2 table with 100 keys, each with a version every 10 time steps up to 1990."""
    table = Scd2Table(
        strained, str(tmp_path), to_nullable_schema(CHANGES_SCHEMA), RULES
    )
    changes = [
        (f"k{key}", 10 * n, 1, "set", "") for key in range(100) for n in range(200)
    ]
    table.merge(create_df(strained, CHANGES_SCHEMA, changes), "first")
    return table


def test_in_order_batch_does_not_read_or_shuffle_closed_versions(strained, history):
    with measured(strained) as metrics:
        history.merge(
            create_df(strained, CHANGES_SCHEMA, [("k1", 5000, 2, "set", "new")]),
            "second",
        )
    # There are 19,900 closed versions. The 100 open versions are few enough to be compacted.
    assert metrics.rows_read < 250 and metrics.rows_shuffled < 150
    latest_df = history.read().where("key = 'k1' AND start_at.time >= 1990")
    assert values(latest_df, "start_at.time", "end_at.time") == [
        (1990, 5000),
        (5000, None),
    ]


def test_late_change_rewrites_only_the_version_it_splits(strained, history):
    with measured(strained) as metrics:
        history.merge(
            create_df(strained, CHANGES_SCHEMA, [("k1", 1925, 2, "set", "late")]),
            "second",
        )
    assert metrics.rows_shuffled < 2000
    written_df = history.closed.storage.read_paths(
        [history.closed.storage.find("second").path]
    )
    assert values(written_df, "_sequence.time", "_next_sequence.time") == [
        (1920, 1925),
        (1925, 1930),
    ]
    assert history.read().count() == 20_001


def test_interrupted_merge_is_not_visible_and_blocks_new_merges(spark, tmp_path):
    history = Scd2Table(spark, str(tmp_path), to_nullable_schema(CHANGES_SCHEMA), RULES)
    first_df, second_df = (
        create_df(spark, CHANGES_SCHEMA, [("k", time, 1, "set", "")]) for time in (1, 2)
    )
    history.merge(first_df, "first")
    with crashes_in(tmp_path), pytest.raises(Crash):
        history.merge(second_df, "second")
    assert values(history.read(), "start_at.time", "end_at.time") == [(1, None)]
    with pytest.raises(RuntimeError, match="interrupted"):
        history.merge(first_df, "third")
    history.merge(second_df, "second")
    assert values(history.read(), "start_at.time", "end_at.time") == [(1, 2), (2, None)]


def test_tombstone_stores_no_values_and_blocks_older_changes_until_expiry(
    spark, tmp_path
):
    current = Scd1Table(spark, str(tmp_path), to_nullable_schema(CHANGES_SCHEMA), RULES)
    deletes = [("old", 5, 1, "delete", "private"), ("new", 9, 1, "delete", "private")]
    current.merge(create_df(spark, CHANGES_SCHEMA, deletes), "deletes")
    assert values(current.events.read(), "value") == [None, None]
    current.expire_tombstones(before=9, write_id="expiry")
    current.merge(
        create_df(
            spark, CHANGES_SCHEMA, [(key, 1, 2, "set", "") for key in ("old", "new")]
        ),
        "late",
    )
    assert values(current.read(), "key") == ["old"]
