"""Tests for querying and maintaining SCD2 history, using hand-computed expectations."""

from datetime import date

from tests.rows import at, change, create_df, landed, values
from tideline import schemas
from tideline.plans.history import audits, maintenance, validity

MINUTES_PER_DAY = 24 * 60


def version(start, end=None, user_id="ann", level="Free", **columns):
    """Build an SCD2 row valid between two minute offsets, with commit time equal to event time."""
    start_fields = dict.fromkeys(schemas.VERSION_START, at(start))
    end_fields = dict.fromkeys(schemas.VERSION_END, None if end is None else at(end))
    return {
        "user_id": user_id,
        "subscription_level": level,
        **start_fields,
        **end_fields,
        **columns,
    }


def history(spark, *versions):
    return create_df(spark, schemas.HISTORY, versions)


def test_as_of_query_does_not_fall_back_to_older_open_version(spark):
    history_df = history(
        spark, version(0, level="Free"), version(10, 20, level="Basic")
    )
    for minute, expected in {-1: [], 9: ["Free"], 10: ["Basic"], 20: []}.items():
        assert (
            values(
                validity.get_versions_as_of(history_df, at(minute)),
                "subscription_level",
            )
            == expected
        )


def test_users_are_counted_at_midnight_on_days_with_commits(spark):
    history_df = history(
        spark,
        version(0, MINUTES_PER_DAY + 1, "ann", "Free"),
        version(MINUTES_PER_DAY + 1, None, "ann", None),
        version(1, 3 * MINUTES_PER_DAY, "bo", "Free"),
        version(3 * MINUTES_PER_DAY + 5, None, "cy", "Basic"),
    )
    assert values(validity.count_daily_users(history_df, "subscription_level")) == [
        (date(2025, 3, 1), "Free", 1),
        (date(2025, 3, 2), "Free", 2),
        (date(2025, 3, 4), None, 1),
    ]


def test_audit_reports_each_integrity_violation(spark):
    intervals = [
        (0, 10),
        (10, 15),
        (20, 40),
        (20, 40),
        (30, 30),
        (50, None),
        (60, None),
    ]
    violations_df = audits.find_integrity_violations(
        history(spark, *[version(*interval) for interval in intervals])
    )
    assert values(violations_df, "start_ts", "finding") == [
        (at(10), "gap"),
        (at(20), "overlap"),
        (at(20), "repeated"),
        (at(30), "gap"),
        (at(30), "inverted"),
        (at(50), "overlap"),
    ]


def test_compaction_does_not_merge_across_gaps_or_tracked_changes(spark):
    history_df = history(
        spark,
        version(0, 10, last_login=at(99)),
        version(10, 20, last_login=at(1)),
        version(25, 30),
        version(30, None, level=None),
    )
    columns = ("start_ts", "end_ts", "merged_versions", "last_login")
    assert values(maintenance.compact_versions(history_df), *columns) == [
        (at(0), at(20), 2, at(99)),
        (at(25), at(30), 1, None),
        (at(30), None, 1, None),
    ]
    assert values(
        maintenance.compact_versions(history_df, ["email"]), "merged_versions"
    ) == [2, 2]


def test_late_change_splits_version_and_respects_existing_delete(spark):
    history_df = history(spark, version(0, 20), version(50))
    feed_df = create_df(
        spark, schemas.CHANGE_FEED, [change(landed(10)), change(landed(60))]
    )
    assert values(
        maintenance.merged_versions(history_df, feed_df), "start_ts", "end_ts"
    ) == [
        (at(0), at(10)),
        (at(10), at(20)),
        (at(50), at(60)),
        (at(60), None),
    ]
