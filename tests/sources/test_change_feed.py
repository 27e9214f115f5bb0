"""Tests for commits to a bronze table's change feed."""

from datetime import datetime, timezone

import pytest

from tests.crashes import overtaken_by
from tests.rows import change, create_df, landed, values
from tideline import schemas
from tideline.sources.change_feed import ChangeFeed
from tideline.sources.datasets import BRONZE_CHANGES
from tideline.sources.tables import ConcurrentWriteError


def insert(feed, offset):
    return feed.insert(
        create_df(feed.spark, schemas.BRONZE, [landed(offset)]), f"offset-{offset}"
    )


def test_replayed_commit_returns_original_version(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path))
    assert [insert(feed, offset) for offset in (7, 8, 7)] == [1, 2, 1]
    assert values(feed.read(), "record_offset", "_change_type") == [
        (7, "insert"),
        (8, "insert"),
    ]


def test_commit_is_ordered_after_future_dated_seed(spark, tmp_path, folder):
    future_ts = datetime(2200, 1, 1, tzinfo=timezone.utc)
    seed_path = folder.add(
        BRONZE_CHANGES, [{**change(landed(1), 40), "_commit_timestamp": future_ts}]
    )
    feed = ChangeFeed(spark, str(tmp_path / "bronze"), seed_path)
    assert insert(feed, 2) == 41
    assert values(feed.read_commit(41), "_commit_timestamp")[0] > future_ts


def test_version_range_read_prunes_other_commits(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path))
    for offset in (7, 8, 9):
        insert(feed, offset)
    second_commit_df = feed.read(first_version=2, last_version=2)
    assert values(second_commit_df, "record_offset") == [8]
    assert all("offset-8" in file for file in second_commit_df.inputFiles())


def test_empty_edit_creates_no_commit(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path))
    assert feed.edit("nothing", lambda changes_df: changes_df) is None
    assert insert(feed, 1) == 1


def test_edit_fails_on_concurrent_commit(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path))
    insert(feed, 1)

    def insert_during_edit(changes_df):
        insert(feed, 2)
        return changes_df

    with pytest.raises(ConcurrentWriteError):
        feed.edit("repeat", insert_during_edit)
    assert values(feed.read(), "record_offset") == [1, 2]


@pytest.mark.parametrize("winner", ["insert", "delete"])
def test_concurrent_insert_and_delete_conflict_on_same_version(spark, tmp_path, winner):
    feed = ChangeFeed(spark, str(tmp_path))
    insert(feed, 1)
    deletes_df = create_df(
        spark, schemas.CHANGE_FEED, [change(landed(1), kind="delete")]
    )
    writers = {
        "insert": lambda: insert(feed, 2),
        "delete": lambda: feed.edit("delete", lambda changes_df: deletes_df),
    }
    winning_writer, (losing_writer,) = writers.pop(winner), writers.values()
    with overtaken_by(winning_writer), pytest.raises(ConcurrentWriteError):
        losing_writer()
    assert values(feed.read(2), "_commit_version", "_change_type") == [(2, winner)]
    assert losing_writer() == 3


def test_versions_are_not_reused_after_rewrite(spark, tmp_path, folder):
    seed_path = folder.add(BRONZE_CHANGES, [change(landed(1), 5), change(landed(2), 9)])
    feed = ChangeFeed(spark, str(tmp_path / "bronze"), seed_path)
    feed.rewrite("trim", lambda changes_df: changes_df.where("record_offset = 1"))
    assert insert(feed, 3) > 9
    assert values(feed.read(), "record_offset") == [1, 3]
    assert values(feed.read(5, 9), "record_offset") == [1]
