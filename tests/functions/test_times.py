"""Tests for date and timestamp expressions, run with a non-UTC session time zone."""

from datetime import date, datetime, timezone

from tests.rows import create_df, values
from tideline.functions import times


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def assert_function_outputs(spark, function, input_type, expected):
    df = create_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert dict(values(df.select("given", function("given")))) == expected


def test_parse_iso_time_defaults_to_utc(spark):
    expected = {
        "2025-03-09T02:30:00Z": utc_datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00": utc_datetime(2025, 3, 9, 2, 30),
        "2025-03-09t02:30z": utc_datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00,5": utc_datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2025-03-09T02:30:00-03:30": utc_datetime(2025, 3, 9, 6),
        "2025-03-09T02:30+0200": utc_datetime(2025, 3, 9, 0, 30),
        "2025-03-09T02:30:00.999999999Z": utc_datetime(2025, 3, 9, 2, 30, 0, 999999),
        "1969-12-31T23:59:59.9999999Z": utc_datetime(1969, 12, 31, 23, 59, 59, 999999),
        "2025-03-09": utc_datetime(2025, 3, 9),
    }
    assert_function_outputs(spark, times.parse_iso_time, "string", expected)


def test_parse_iso_time_handles_uncommon_formats(spark):
    expected = {
        "20250309T023000Z": utc_datetime(2025, 3, 9, 2, 30),
        "20250309T0230-0330": utc_datetime(2025, 3, 9, 6),
        "20250309": utc_datetime(2025, 3, 9),
        "2024-366T02": utc_datetime(2024, 12, 31, 2),
        "2025-W01-1": utc_datetime(2024, 12, 30),
        "2020W537T02,5": utc_datetime(2021, 1, 3, 2, 30),
        "2021-W01-1T00:00.5": utc_datetime(2021, 1, 4, 0, 0, 30),
        "2025-03-09T24:00:00Z": utc_datetime(2025, 3, 10),
        "2025-03-09T23:59:00+23:59": utc_datetime(2025, 3, 9),
        "2016-12-31T23:59:60Z": utc_datetime(2017, 1, 1),
        "1990-12-31T15:59:60.25-08:00": utc_datetime(1991, 1, 1, 0, 0, 0, 250000),
    }
    invalid = [
        "2025-366",
        "2025-000",
        "2025-W53-1",
        "2025-0309",
        "20250230",
        "2025-03-09T02:3000",
    ]
    invalid += [
        "2025-03-09T24:00:01",
        "2025-03-09T23:59:60Z",
        "2016-12-31T23:59:60+01:00",
    ]
    assert_function_outputs(
        spark, times.parse_iso_time, "string", expected | dict.fromkeys(invalid)
    )


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    malformed = [
        "",
        "2025",
        "now",
        "02:30:00",
        " 2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00Z\n",
    ]
    out_of_range = [
        "2025-02-29T00:00:00Z",
        "2025-03-09T25:00:00Z",
        "2025-03-09T02:60:00",
    ]
    assert_function_outputs(
        spark, times.parse_iso_time, "string", dict.fromkeys(malformed + out_of_range)
    )


def test_parse_date_requires_valid_yyyy_mm_dd(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024",
        "2024-02-29 ",
        "2024-02-29T00:00:00",
        "29/02/2024",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_function_outputs(spark, times.parse_date, "string", expected)


def test_is_rfc3339_requires_seconds_offset_and_valid_date(spark):
    expected = {
        "2025-03-09T02:30:00.123456789012+23:59": True,
        "2025-03-09t02:30:00z": True,
        "2016-12-31T23:59:60Z": True,
        "2025-03-09T02:30:60Z": False,
        "2025-03-09T02:30:00+24:00": False,
        "20250309T023000Z": False,
        "2025-03-09T02:30:00": False,
        "2025-03-09T02:30Z": False,
        "2025-02-30T02:30:00Z": False,
    }
    assert_function_outputs(spark, times.is_rfc3339, "string", expected)


def test_utc_text_strips_trailing_fractional_zeros(spark):
    expected = {
        utc_datetime(2025, 3, 9, 2, 30): "2025-03-09 02:30:00",
        utc_datetime(2025, 3, 9, 2, 30, 0, 120000): "2025-03-09 02:30:00.12",
        utc_datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31 23:59:59.000001",
    }
    assert_function_outputs(spark, times.utc_text, "timestamp", expected)


def test_day_and_hour_rounding_handles_pre_epoch_timestamps(spark):
    pre_epoch = utc_datetime(1969, 12, 31, 23, 59, 59, 999999)
    midnight = utc_datetime(2025, 3, 9)
    expected_hours = {pre_epoch: utc_datetime(1969, 12, 31, 23), midnight: midnight}
    assert_function_outputs(spark, times.utc_hour, "timestamp", expected_hours)
    assert_function_outputs(
        spark, times.utc_date, "timestamp", {pre_epoch: date(1969, 12, 31)}
    )
    expected_dates = {pre_epoch: date(1970, 1, 1), midnight: midnight.date()}
    assert_function_outputs(spark, times.next_utc_midnight, "timestamp", expected_dates)
