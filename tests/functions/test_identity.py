"""Tests for record id generation."""

from hashlib import sha256

import pytest

from tests.rows import create_df, make_record, values
from tideline import schemas
from tideline.functions.identity import record_id


@pytest.mark.parametrize(
    ("key", "value", "hashed"),
    [
        (b"k", b"v", b"k||v||"),
        (None, b"v", b"v||"),
        (b"", None, b"||"),
        (b"\xff", b"\xc3\x00", b"\xff||\xc3\x00||"),
    ],
)
def test_record_id_skips_nulls_and_hashes_raw_bytes(spark, key, value, hashed):
    df = create_df(
        spark, schemas.RECORD, [make_record(7, record_key=key, record_value=value)]
    )
    expected = sha256(hashed + b"profiles||0||7||2025-03-01 00:07:00||0").hexdigest()
    assert values(df.select(record_id())) == [expected]
