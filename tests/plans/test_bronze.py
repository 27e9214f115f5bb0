"""Tests for offset sampling, bronze deletes and restores, and consumer bootstrapping."""

from collections import Counter

import pytest

from tests.rows import change, create_df, landed, values
from tideline.plans.bronze import consumers, edits, queries
from tideline.plans.bronze.state import live_rows
from tideline.schemas import BRONZE_KEY, RECORD_KEY
from tideline.sources.change_feed import ChangeFeed
from tideline.sources.datasets import BRONZE_CHANGES, OFFSET_DELETES, STORED_PROFILES
from tideline.sources.tables import ParquetTable


def draw(spark, offsets, draws):
    sources = [({"record_offset": offset},) for offset in offsets]
    profiles_df = create_df(spark, "source struct<record_offset: bigint>", sources)
    return values(edits.sample_offsets(profiles_df, draws, seed=0), "random_offsets")


def test_large_offsets_are_sampled_uniformly_excluding_max(spark):
    min_offset = 2**62 + 1
    counts = Counter(draw(spark, [min_offset, None, min_offset + 4], draws=2000))
    assert sorted(counts) == list(range(min_offset, min_offset + 4))
    assert all(420 < count < 580 for count in counts.values())


@pytest.mark.parametrize(
    ("offsets", "drawn"), [([7, 7], 7), ([None], None), ([], None)]
)
def test_sampling_handles_empty_offset_range(spark, offsets, drawn):
    assert draw(spark, offsets, draws=10) == [drawn] * 10


def test_stored_sample_is_stable_across_reads(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    sample_df = queries.random_offset_draw(spark, data_dir)
    offsets = values(
        STORED_PROFILES.read(spark, data_dir).select("source.record_offset").dropna()
    )
    expected_bounds = [(draw_no, offsets[0], offsets[-1]) for draw_no in range(10)]
    assert values(sample_df, "draw_no", "min_offset", "max_offset") == expected_bounds
    assert values(sample_df, "random_offsets") == values(
        sample_df.repartition(3), "random_offsets"
    )


def test_offset_is_deleted_once_per_topic_partition(spark, tmp_path, folder):
    rows = [landed(1), landed(1), landed(1, topic_partition=5), landed(2)]
    seed_path = folder.add(BRONZE_CHANGES, [change(row, 4) for row in rows])
    bronze = ChangeFeed(spark, f"{tmp_path}/bronze", seed_path)
    offsets_df = create_df(spark, "random_offsets bigint", [(1,), (1,), (None,), (9,)])
    assert edits.delete_offsets(bronze, offsets_df) == 5
    assert values(bronze.read_commit(5), *RECORD_KEY) == [(0, 1), (5, 1)]
    assert values(live_rows(bronze.read()), "record_offset") == [2]
    assert edits.delete_offsets(bronze, offsets_df) is None


def test_offset_list_filter_and_join_match_same_rows(spark, awkward_dir):
    feed_df = BRONZE_CHANGES.read(spark, awkward_dir)
    offsets_df = OFFSET_DELETES.read(spark, awkward_dir)
    via_list = edits.SampledOffsets(offsets_df)
    via_join = edits.SampledOffsets(offsets_df, max_listed=3)
    assert (
        values(via_list.live_rows(feed_df)) == values(via_join.live_rows(feed_df)) != []
    )


def test_restore_reverts_table_and_preserves_history(spark, tmp_path, awkward_dir):
    bronze = ChangeFeed(spark, str(tmp_path), BRONZE_CHANGES.path(awkward_dir))

    def read_snapshot(version):
        return values(
            live_rows(bronze.read(last_version=version)), *BRONZE_KEY, "value_str"
        )

    before_restore = read_snapshot(None)
    restored_version = edits.restore_version(bronze, 30)
    assert read_snapshot(restored_version) == read_snapshot(30) != before_restore
    assert read_snapshot(restored_version - 1) == before_restore
    assert edits.restore_version(bronze, 30) is None


def test_new_consumer_receives_one_snapshot_and_catches_up(
    spark, tmp_path, awkward_dir
):
    bronze = ChangeFeed(spark, f"{tmp_path}/bronze", BRONZE_CHANGES.path(awkward_dir))
    received = ParquetTable(spark, f"{tmp_path}/received", consumers.DELIVERY_SCHEMA)
    for _ in range(2):
        consumers.stream_from_snapshot(bronze, 30, f"{tmp_path}/flow", received.append)
    assert [write.write_id == "snapshot-30" for write in received.writes()] == [
        True,
        False,
    ]
    assert values(live_rows(received.read())) == values(live_rows(bronze.read()))
