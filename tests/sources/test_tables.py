"""Tests that table writes are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.crashes import overtaken_by
from tests.rows import create_df, values
from tideline.sources.tables import ConcurrentWriteError, MaterializedView, ParquetTable

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), SCHEMA)


def rows(table, *records):
    return create_df(table.spark, SCHEMA, records)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().isEmpty()


def test_duplicate_write_id_is_skipped(table):
    for write_id in ("first", "second", "first"):
        table.append(rows(table, (write_id, 1)), write_id)
    assert values(table.read(), "key") == ["first", "second"]


def test_columns_are_matched_by_name(spark, table):
    table.append(
        create_df(spark, "other int, value int, key string", [(0, 1, "a")]), "first"
    )
    assert values(table.read()) == [("a", 1)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, table):
    failing_df = spark.range(4).selectExpr(
        "'a' AS key", "if(id = 3, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.append(failing_df, "first")
    assert table.read().isEmpty()
    table.append(rows(table, ("a", 1)), "first")
    assert values(table.read()) == [("a", 1)]


def test_reader_snapshot_is_isolated_from_rewrite(table):
    table.append(rows(table, ("a", 1)), "first")
    snapshot_df = table.read()
    table.rewrite("double", lambda df: df.selectExpr("key", "value * 2 AS value"))
    assert values(snapshot_df) == [("a", 1)]
    assert values(table.read()) == [("a", 2)]
    assert table.superseded_paths() == [table.find("first").path]


def test_compaction_preserves_rows_and_write_ids(table):
    for write_id in ("first", "second"):
        table.append(rows(table, ("a", 1)), write_id)
    table.compact()
    table.append(rows(table, ("a", 1)), "second")
    assert values(table.read()) == [("a", 1), ("a", 1)]
    assert len(table.read().inputFiles()) == 1


def test_rewrite_fails_on_concurrent_append_without_data_loss(table):
    def append_during_rewrite(df):
        table.append(rows(table, ("late", 1)), "meanwhile")
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite("copy", append_during_rewrite)
    assert values(table.read(), "key") == ["late"]


def test_compaction_fails_on_commit_conflict_without_data_loss(table):
    for key in "ab":
        table.append(rows(table, (key, 1)), key)
    with overtaken_by(lambda: table.append(rows(table, ("c", 1)), "c")):
        with pytest.raises(ConcurrentWriteError):
            table.compact()
    assert values(table.read(), "key") == ["a", "b", "c"]
    assert not list(Path(table.path).rglob("replace-*"))


def test_append_uses_next_write_number_on_commit_conflict(table):
    for key in "ab":
        table.append(rows(table, (key, 1)), key)
    with overtaken_by(table.compact):
        table.append(rows(table, ("c", 1)), "c")
    assert values(table.read(), "key") == ["a", "b", "c"]
    assert [write.number for write in table.writes()] == [1, 2, 3, 4]


def test_concurrent_writes_with_same_id_commit_once(table):
    with overtaken_by(lambda: table.append(rows(table, ("a", 1)), "same")):
        table.append(rows(table, ("a", 1)), "same")
    assert values(table.read(), "key") == ["a"]


def test_seed_is_read_in_place_and_never_modified(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    create_df(spark, SCHEMA, [("old", 1)]).write.parquet(seed_path)
    seed_files = sorted(Path(seed_path).iterdir())
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, seed_path)
    table.append(rows(table, ("new", 2)), "first")
    assert values(table.read(), "key") == ["new", "old"]
    table.replace(rows(table), "clear")
    assert table.read().isEmpty()
    assert sorted(Path(seed_path).iterdir()) == seed_files


def test_seeded_table_cannot_be_opened_without_seed(spark, tmp_path):
    seeded_table = ParquetTable(spark, str(tmp_path), SCHEMA, seed="elsewhere")
    seeded_table.append(rows(seeded_table, ("new", 2)), "first")
    with pytest.raises(ValueError, match="existing data"):
        ParquetTable(spark, str(tmp_path), SCHEMA).read()


def test_write_id_with_path_traversal_is_rejected(table):
    with pytest.raises(ValueError, match="write id"):
        table.append(rows(table), "../elsewhere")


def test_materialized_view_changes_only_on_refresh(spark, tmp_path):
    view = MaterializedView(spark, str(tmp_path), "token string")
    view.refresh(spark.sql("SELECT uuid() AS token"))
    initial_tokens = values(view.read())
    assert values(view.read()) == initial_tokens
    view.refresh(spark.sql("SELECT uuid() AS token"))
    assert values(view.read()) != initial_tokens
