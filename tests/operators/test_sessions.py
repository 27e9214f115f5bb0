"""Tests for event sessionization."""

from datetime import timedelta

from tests.rows import at, create_df, values
from tideline.operators.sessions import merge_spans, to_spans

SESSION_GAP = timedelta(minutes=30)


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    just_after_gap = at(90) + timedelta(microseconds=1)
    events = [
        ("a", at(0)),
        ("a", at(30)),
        ("a", at(60)),
        ("a", at(60)),
        ("a", just_after_gap),
    ]
    events_df = create_df(spark, "key string, time timestamp", [*events, ("b", at(75))])
    assert values(
        merge_spans(
            to_spans(events_df, ["key"], "time", SESSION_GAP), ["key"], SESSION_GAP
        )
    ) == [
        ("a", at(0), at(60), 4),
        ("a", just_after_gap, just_after_gap, 1),
        ("b", at(75), at(75), 1),
    ]
