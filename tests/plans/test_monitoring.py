"""Tests for data loss, lag and duplicate reports, using hand-computed expectations."""

from tests.rows import at, change, create_df, landed, make_record, values
from tideline import schemas
from tideline.plans.monitoring import layers, offsets


def test_deleted_offset_is_not_reported_as_gap(spark):
    changes = [change(landed(offset)) for offset in (3, 4, 5, 9, 9)]
    feed_df = create_df(
        spark, schemas.CHANGE_FEED, [*changes, change(landed(4), 2, "delete")]
    )
    assert values(offsets.find_gaps(feed_df)) == [(0, 6, 8, 3, at(5), at(9))]


def test_lag_includes_partitions_missing_from_topic_or_bronze(spark):
    records = [
        make_record(7),
        make_record(7),
        make_record(9),
        make_record(1, topic_partition=1),
    ]
    changes = [change(landed(4)), change(landed(2, topic_partition=2))]
    lag_df = offsets.measure_lag(
        create_df(spark, schemas.RECORD, records),
        create_df(spark, schemas.CHANGE_FEED, changes),
    )
    assert values(lag_df) == [
        (0, 7, 9, 4, 2, at(7), 2),
        (1, 1, 1, None, 1, at(1), 0),
        (2, None, None, 2, 0, None, 0),
    ]


def test_retry_duplicates_require_identical_bytes_at_different_offsets(spark):
    messages = [(b"k", None), (b"k", b""), (b"a:b", b"c"), (b"a", b"b:c"), (b"k", None)]
    records = [
        make_record(offset, record_key=key, record_value=value, record_ts=at(0))
        for offset, (key, value) in enumerate(messages)
    ]
    retries_df = offsets.find_retry_duplicates(
        create_df(spark, schemas.RECORD, records * 2)
    )
    assert values(retries_df, "record_offset", "original_offset", "copies") == [
        (4, 0, 2)
    ]


def test_lateness_is_measured_against_running_max_timestamp(spark):
    minutes = [0, 100, 100, 99, 30, 101]
    records = [
        make_record(offset, record_ts=at(minute))
        for offset, minute in enumerate(minutes)
    ]
    report_df = offsets.measure_out_of_order(
        create_df(spark, schemas.RECORD, records * 2)
    )
    assert values(report_df) == [("profiles", 0, 6, 2, 1, 1, 0, 70 * 60_000)]


def test_refresh_impact_reports_every_effect_type(spark):
    changes = [change(landed(offset)) for offset in (0, 1, 2, 4, 5)] + [
        change(landed(2), 2, "delete"),
        change(landed(4, value_str=None), 2, "update_postimage"),
        change(landed(5, ingest_time=at(2000)), 3),
    ]
    archived_rows = [landed(offset) for offset in (0, 0, 2, 3, 4, 5)]
    impact_df = layers.compute_refresh_impact(
        create_df(spark, schemas.CHANGE_FEED, changes),
        create_df(spark, schemas.BRONZE, archived_rows),
    )
    expected_effects = ["lost", "resurrected", "added", "reverted", "copies_changed"]
    assert values(impact_df, "record_offset", "effect") == list(
        enumerate(expected_effects, start=1)
    )
