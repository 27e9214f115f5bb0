"""Tests for payload validation and data quality expectations. Invalid messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import change, create_df, landed, payload, make_record, values
from tideline import schemas
from tideline.plans.profiles.changes import parse_changes
from tideline.plans.quality.queries import payload_rejects
from tideline.plans.quality.tables import ValidatedMessages, ExpectationSplit
from tideline.sources.datasets import BRONZE_CHANGES


def test_parse_changes_reports_highest_priority_fault(spark):
    expected_faults = {
        payload(): None,
        payload(last_login=None, registration_date=..., preferences=None): None,
        None: "null_value",
        "": "malformed",
        '{"a": 1, "a": 1}': "malformed",
        "null": "not_object",
        payload(user=None, last_login="never"): "no_user_id",
        payload(last_login=20250301): "bad_cast",
        payload(registration_date="2023-02-29"): "bad_cast",
        payload(preferences=[]): "bad_cast",
    }
    df = create_df(spark, "value_str string", [(text,) for text in expected_faults])
    assert dict(values(parse_changes(df), "value_str", "fault")) == expected_faults


def test_strict_mode_fails_on_bad_cast_but_not_on_missing_key(spark, folder):
    folder.add(
        BRONZE_CHANGES,
        [change(landed(1, value_str=text)) for text in (None, "[]", "{}")],
    )
    assert payload_rejects(spark, folder.path, strict=True).count() == 3
    folder.add(
        BRONZE_CHANGES, [change(landed(2, value_str=payload(last_login="never")))]
    )
    with pytest.raises(
        StreamingQueryException, match="bad_cast payload .* at offset 2"
    ):
        payload_rejects(spark, folder.path, strict=True)


def test_invalid_messages_retain_raw_bytes_and_all_failure_reasons(spark, tmp_path):
    cases = {
        payload(user=17, email="a b@c", last_name=...): (
            "format:email,missing:last_name,type:user_id"
        ),
        payload(preferences={"language": None}): (
            "missing:preferences.notifications,type:preferences.language"
        ),
        payload(preferences="en"): "type:preferences",
        payload(last_login="2025-03-01T00:00:00"): "format:last_login",
    }
    reasons = {
        b'{"a": "\xff"}': "not_object",
        **{text.encode(): cases[text] for text in cases},
    }
    valid_payload = payload(first_name="", extra=[1]).encode()
    records = [
        make_record(n, record_value=value)
        for n, value in enumerate([valid_payload, *reasons])
    ]
    messages = ValidatedMessages(spark, str(tmp_path))
    messages.refresh(create_df(spark, schemas.RECORD, records * 2))
    assert values(messages.valid.read(), "record_value") == [valid_payload]
    assert values(messages.invalid.read(), "record_value", "reasons") == sorted(
        reasons.items()
    )


def test_expectations_split_any_table_and_treat_null_as_failure(spark, tmp_path):
    df = create_df(spark, "n int", [(2,), (2,), (3,), (-1,), (None,)])
    rules = {"positive": "n > 0", "even": "n % 2 = 0"}
    split = ExpectationSplit(spark, str(tmp_path), df.schema, rules)
    split.refresh(df)
    assert values(split.kept.read()) == [2, 2]
    both_rules = "even,positive"
    assert values(split.quarantined.read()) == [
        (None, both_rules),
        (-1, both_rules),
        (3, "even"),
    ]
    assert values(split.metrics.read()) == [("even", 2, 3), ("positive", 3, 2)]
