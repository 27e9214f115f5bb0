"""Tests for text expressions. The invalid byte sequences are synthetic."""

import random

from tests.rows import create_df, values
from tideline.functions.text import decode_utf8, trim_and_lower_ascii


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(0)
    alphabet = b"a\x00\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf4\xf5\xff"
    samples = {bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)}
    df = create_df(spark, "data binary", [(data,) for data in samples])
    decoded = values(df.select("data", decode_utf8("data")))
    assert [
        (data, text) for data, text in decoded if text != data.decode(errors="replace")
    ] == []


def test_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    df = create_df(spark, "text string", [("  A bÉİ\t ",)])
    assert values(df.select(trim_and_lower_ascii("text"))) == ["a bÉİ\t"]
