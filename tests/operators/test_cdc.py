"""Tests for change data capture (CDC) operators on batch DataFrames."""

from dataclasses import replace

import pytest

from tests.rows import create_df, values
from tideline.operators import cdc

CHANGES_SCHEMA = "key string, time int, commit int, kind string, value string"
RULES = cdc.CdcConfig(
    keys=["key"],
    sequence_by=["time", "commit"],
    tie_break=["value"],
    delete_when="kind = 'delete'",
    truncate_when="kind = 'truncate'",
    except_columns=["time", "commit", "kind"],
)

# Each case is (changes for one key, expected SCD1 values, expected SCD2 versions and intervals).
CASES = {
    "a late change goes before the current one": (
        [(10, 1, "set", "new"), (5, 2, "set", "old")],
        ["new"],
        [("new", 10, 1, None, None), ("old", 5, 2, 10, 1)],
    ),
    "deleting the latest change removes the key": (
        [(5, 1, "set", "only"), (5, 2, "delete", "only")],
        [],
        [("only", 5, 1, 5, 2)],
    ),
    "deleting an older change only leaves a gap": (
        [(5, 1, "set", "old"), (10, 1, "set", "new"), (5, 2, "delete", "old")],
        ["new"],
        [("new", 10, 1, None, None), ("old", 5, 1, 5, 2)],
    ),
    "a late change doesn't revive a deleted key": (
        [(10, 1, "set", "new"), (10, 2, "delete", "new"), (7, 3, "set", "old")],
        [],
        [("new", 10, 1, 10, 2), ("old", 7, 3, 10, 1)],
    ),
    "a delete wins a tie": ([(5, 1, "delete", "a"), (5, 1, "set", "z")], [], []),
    "the tie-break picks among equals and repeats count once": (
        [(5, 1, "set", "z"), (5, 1, "set", "a"), (5, 1, "set", "z")],
        ["z"],
        [("z", 5, 1, None, None)],
    ),
    "a condition that is null deletes nothing": (
        [(5, 1, None, "kept")],
        ["kept"],
        [("kept", 5, 1, None, None)],
    ),
}


@pytest.mark.parametrize(
    ("changes", "current", "versions"), CASES.values(), ids=list(CASES)
)
def test_changes_are_applied_in_sequence_order(spark, changes, current, versions):
    changes_df = create_df(
        spark, CHANGES_SCHEMA, [("k", *change) for change in changes]
    )
    assert values(cdc.apply_scd1(changes_df, RULES), "value") == current
    assert (
        values(cdc.apply_scd2(changes_df, RULES), "value", "start_at.*", "end_at.*")
        == versions
    )


def test_truncate_removes_scd1_rows_up_to_its_sequence_and_preserves_scd2(spark):
    changes = [("a", 5, 1, "set", ""), ("b", 10, 2, "set", ""), ("c", 10, 3, "set", "")]
    changes_df = create_df(
        spark, CHANGES_SCHEMA, [*changes, (None, 10, 2, "truncate", None)]
    )
    assert values(cdc.apply_scd1(changes_df, RULES), "key") == ["c"]
    assert values(cdc.apply_scd2(changes_df, RULES).where("end_at IS NULL"), "key") == [
        "a",
        "b",
        "c",
    ]


def test_changes_with_null_key_or_sequence_are_invalid(spark):
    invalid_changes = [(None, 1, 1, "set", "no key"), ("k", None, 1, "set", "no time")]
    changes_df = create_df(
        spark, CHANGES_SCHEMA, [*invalid_changes, ("k", 1, 1, "set", "ok")]
    )
    assert values(cdc.apply_scd1(changes_df, RULES)) == [("k", "ok")]
    assert values(cdc.get_invalid_changes(changes_df, RULES), "value") == [
        "no key",
        "no time",
    ]


def test_supports_composite_keys(spark):
    config = replace(
        RULES, keys=["key", "commit"], sequence_by=["time"], except_columns=["kind"]
    )
    changes_df = create_df(
        spark,
        CHANGES_SCHEMA,
        [("k", 1, 1, "", "a"), ("k", 2, 1, "", "b"), ("k", 1, 2, "", "c")],
    )
    assert values(cdc.apply_scd1(changes_df, config)) == [
        ("k", 1, 2, "b"),
        ("k", 2, 1, "c"),
    ]


def test_supports_non_orderable_value_columns(spark):
    changes_df = create_df(
        spark, CHANGES_SCHEMA, [("k", 1, 1, "set", "a"), ("k", 2, 1, "set", "b")]
    )
    tagged_df = changes_df.selectExpr("*", "map('tag', value) AS tags")
    assert values(cdc.apply_scd1(tagged_df, RULES), "tags.tag") == ["b"]
    assert values(cdc.apply_scd2(tagged_df, RULES), "tags.tag") == ["a", "b"]


def test_diff_snapshots_returns_inserts_updates_and_deletes(spark):
    before_df = create_df(
        spark, "key int, value string", [(1, "gone"), (2, None), (3, None)]
    )
    after_df = create_df(
        spark, "key int, value string", [(2, "set"), (3, None), (4, "new")]
    )
    assert values(cdc.diff_snapshots(before_df, after_df, ["key"])) == [
        (1, "gone", "delete"),
        (2, None, "update_preimage"),
        (2, "set", "update_postimage"),
        (4, "new", "insert"),
    ]
