"""Tests for idempotency and crash recovery of profile jobs."""

import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tests.crashes import crashes_in, retry_on_crash
from tests.rows import at, change, landed, payload, values
from tideline import schemas
from tideline.plans.history.maintenance import merge_changes
from tideline.plans.profiles import merges, queries
from tideline.plans.profiles.changes import parse_changes
from tideline.plans.profiles.export import TopicExport
from tideline.plans.profiles.tables import (
    CurrentProfiles,
    Quarantine,
    SegmentCounts,
    apply_commits,
    apply_feed,
)
from tideline.sources.change_feed import ChangeFeed
from tideline.sources.datasets import BRONZE_CHANGES, STORED_HISTORY, STORED_PROFILES
from tideline.sources.tables import ParquetTable


def truncate(minute, version):
    return change(landed(-1, record_ts=at(minute), value_str=None), version, "truncate")


def content(table):
    return values(table.read().select(F.struct("*").cast("string")))


def test_backlog_merge_is_idempotent(spark, tmp_path, awkward_dir):
    table = ParquetTable(
        spark, str(tmp_path), schemas.PROFILE, STORED_PROFILES.path(awkward_dir)
    )
    snapshots = [content(table)]
    for _ in range(2):
        merges.merge_backlog(table, BRONZE_CHANGES.read(spark, awkward_dir))
        snapshots.append(content(table))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_history_merge_is_idempotent(spark, tmp_path, awkward_dir):
    table = ParquetTable(
        spark, str(tmp_path), schemas.HISTORY, STORED_HISTORY.path(awkward_dir)
    )
    snapshots = [content(table)]
    for _ in range(2):
        merge_changes(table, BRONZE_CHANGES.read(spark, awkward_dir))
        snapshots.append(content(table))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_quarantine_release_respects_original_sequence_and_is_idempotent(
    spark, tmp_path, folder
):
    rows = [
        landed(1, "ann"),
        landed(2, "ann", "en-GB"),
        landed(3, "bo", "EN"),
        landed(4, "bo"),
    ]
    folder.add(BRONZE_CHANGES, [change(row) for row in [*rows, landed(5, "cy", "eng")]])
    profiles = CurrentProfiles(spark, f"{tmp_path}/profiles")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    feed_df = BRONZE_CHANGES.stream(spark, folder.path)
    apply_feed(feed_df, f"{tmp_path}/flow", profiles.target, quarantine.target)

    for expected_user_ids in (["ann"], []):
        released_df = merges.release_quarantine(
            quarantine, profiles, merges.is_english_variant()
        )
        assert values(released_df, "user_id") == expected_user_ids
        assert values(profiles.read(), "source.record_offset") == [2, 4]


def test_profile_feed_is_unaffected_by_batching_and_crashes(spark, tmp_path, folder):
    changes = [
        change(landed(10, "ann"), 1),
        change(landed(20, "bo"), 1),
        change(landed(30, "ann"), 2),
        change(landed(5, "ann"), 3),
        truncate(25, 5),
        change(landed(21, "bo"), 6),
        change(landed(30, "ann"), 7, "delete"),
    ]
    bronze = ChangeFeed(
        spark, f"{tmp_path}/bronze", folder.add(BRONZE_CHANGES, changes)
    )
    profiles = CurrentProfiles(spark, f"{tmp_path}/profiles", True)
    checkpoint_dir = f"{tmp_path}/flow"
    with crashes_in(tmp_path) as crashes:
        retry_on_crash(
            lambda: apply_commits(
                bronze, checkpoint_dir, profiles.target, commits_per_step=2
            )
        )
    assert len(crashes) == 6
    feed_df = profiles.read_feed()
    assert values(
        feed_df, "_commit_version", "source.record_offset", "_change_type"
    ) == [
        (1, 10, "insert"),
        (1, 20, "insert"),
        (2, 10, "update_preimage"),
        (2, 30, "update_postimage"),
        (5, 20, "delete"),
        (7, 30, "delete"),
    ]
    assert values(profiles.read_feed(first_version=5), "_commit_version") == [5, 7]


def test_segment_counts_update_after_each_batch(spark, tmp_path, folder):
    segments = SegmentCounts(spark, f"{tmp_path}/segments")
    feed_df = BRONZE_CHANGES.stream(spark, folder.path)

    def apply_batch(*changes):
        folder.add(BRONZE_CHANGES, list(changes))
        apply_feed(feed_df, f"{tmp_path}/flow", segments.target)
        return dict(values(segments.read(), "subscription_level", "profile_count"))

    upgrade = landed(3, value_str=payload("ann", subscription_level="Basic"))
    assert apply_batch(change(landed(1, "ann")), change(landed(2, "bo"))) == {"Free": 2}
    assert apply_batch(change(upgrade, 2)) == {"Free": 1, "Basic": 1}
    assert apply_batch(truncate(2, 3)) == {"Basic": 1}


def test_export_round_trips_valid_profiles_and_rejects_invalid_ones(
    spark, tmp_path, folder
):
    # 02:30 on the last_login date falls in the DST gap of the session time zone.
    valid_profile = json.loads(
        payload("zoë 😀", email="Z@x", first_name="", last_name=' "O\\Neil"\n\x00')
    )
    valid_profile["last_login"] = datetime(2025, 3, 9, 2, 30, 0, 1, timezone.utc)
    valid_profile["registration_date"] = date(987, 6, 5)
    invalid_profile = {
        **valid_profile,
        "user_id": "bo",
        "email": "b o@x",
        "last_login": None,
        "preferences": None,
    }
    folder.add(STORED_PROFILES, [valid_profile, invalid_profile])

    report_df = queries.profiles_topic_export(
        spark, folder.path, f"{tmp_path}/export", topic="seed"
    )
    reasons = "format:email,missing:last_login,missing:preferences.language"
    assert values(
        report_df, "user_id", "record_key", "value_str IS NULL", "reasons"
    ) == [
        ("bo", None, True, f"{reasons},missing:preferences.notifications"),
        ("zoë 😀", "zoë 😀".encode(), False, ""),
    ]
    payloads_df = report_df.where("reasons = ''").select("value_str")
    assert json.loads(values(payloads_df)[0]).keys() == valid_profile.keys()
    assert parse_changes(payloads_df).select(*valid_profile).toArrow().to_pylist() == [
        valid_profile
    ]
    messages_df = TopicExport(spark, f"{tmp_path}/export", "seed").messages.read()
    assert values(messages_df, "topic", "string(value)") == [
        ("seed", *values(payloads_df))
    ]
