"""Tests for column pruning and predicate pushdown on the large tables."""

import re

import pytest

from tideline.plans.catalog import discover_queries


@pytest.fixture
def scans(spark, data_root, capsys):
    def get_plan_lines(name: str, label: str) -> str:
        discover_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        matches = re.findall(rf"^{label}: .*$", capsys.readouterr().out, re.MULTILINE)
        assert matches
        return "\n".join(matches)

    return get_plan_lines


@pytest.mark.parametrize(
    "name",
    [
        "approx_hot_keys",
        "approx_latency_percentiles",
        "average_ingest_latency",
        "consumer_lag",
        "daily_subscription_counts",
        "history_integrity_audit",
        "layer_reconciliation",
        "logins_point_in_time",
        "offset_gaps",
        "topic_time_disorder",
    ],
)
def test_payload_columns_are_pruned(scans, name):
    assert not re.search("value_str|record_value|email", scans(name, "ReadSchema"))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("bronze_delete_preview", "In(record_offset"),
        ("change_feed_deletes_since", "GreaterThanOrEqual(_commit_version,11)"),
        ("consumer_lag", "EqualTo(topic,profiles)"),
        ("history_as_of", "LessThanOrEqual(start_ts"),
        ("newest_records_latency", "GreaterThanOrEqual(record_ts"),
    ],
)
def test_filters_are_pushed_down(scans, name, condition):
    assert condition in scans(name, "PushedFilters")
