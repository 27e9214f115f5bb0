"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from tests.rows import create_df, values
from tideline.functions.json import JsonDocuments, json_type
from tideline.sources.tables import to_nullable_schema


def documents(spark, texts):
    return JsonDocuments(
        create_df(spark, "text string", [(text,) for text in texts]), "text"
    )


def test_is_well_formed_requires_exactly_one_valid_json_value(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        "null",
        "17",
        '"x"',
        "[1, 2]",
        '{"a": 1, "A": {"a": 2}}',
    ]
    malformed = [
        None,
        "",
        " ",
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "1,2",
        "{},4",
        "{},5]",
        '{},"' + hashlib.sha256(b"{}").hexdigest() + '"]',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "line\nbreak"}',
        '{"a": 1, "a": 1}',
        '{"a": 1, "\\u0061": 2}',
        '{"deep": [{"a": 1, "a": 2}]}',
    ]
    parsed = documents(spark, valid + malformed)
    assert values(parsed.rows.where(parsed.is_well_formed()), "text") == sorted(valid)


def test_fields_extracted_as_strings_preserve_formatting(spark):
    expected = {
        '" Ann "': " Ann ",
        '"\\u00e9\\ud83d\\ude00 \\"1.50\\""': 'é😀 "1.50"',
        '""': "",
        "null": None,
        "true": "true",
        "17": "17",
        "-0": "-0",
        "1.50": "1.50",
        "1E+3": "1E+3",
        "9" * 50: "9" * 50,
        '[1,"x"]': '[1,"x"]',
        "[1.5,2]": "[1.5,2]",
        '{"x":1.5}': '{"x":1.5}',
    }
    cases = {
        f'{{"a": {value}, "b": {{"c": {value}}}}}': text
        for value, text in expected.items()
    }
    schema = to_nullable_schema("a string, b struct<c: string>")
    df = documents(spark, cases).with_texts(schema, "found")
    assert dict(values(df, "text", "found.a")) == cases
    assert dict(values(df, "text", "found.b.c")) == cases


def test_preserving_number_format_leaves_nested_numbers_unchanged(spark):
    parsed = documents(
        spark, ['{"a": 1.50, "b": {"c": [1.5, {"x": 2.5}]}, "d": "text", "e": 7}']
    )
    schema = to_nullable_schema(
        "a string, b struct<c: string>, d string, e struct<f: string>"
    )
    assert values(parsed.with_texts(schema, "found"), "found") == [
        {"a": "1.50", "b": {"c": '[1.5,{"x":2.5}]'}, "d": "text", "e": None}
    ]


def test_string_array_accepts_only_arrays_of_strings(spark):
    invalid = ['["a", 1]', '["a", null]', '[["a"]]', '"a"', "null", "{}"]
    expected = {'["a", "", "1"]': ["a", "", "1"], "[]": [], **dict.fromkeys(invalid)}
    parsed = documents(spark, expected)
    assert dict(values(parsed.rows.select("text", parsed.string_array("")))) == expected


def parse_strict_json(text):
    """Return (is well formed, field 'a' as text), using Python's parser as the reference."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        document = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_int=str,
            parse_float=str,
        )
    except ValueError:
        return False, None
    value = document.get("a") if isinstance(document, dict) else None
    return True, json.dumps(value) if isinstance(value, bool) else value


def test_fuzzed_json_matches_python_parser(spark):
    rng, texts = random.Random(0), set()
    seed_texts = [
        '{"a":"x\\ 1.0"","b":{"a":2,"aa":[1e5,null]},"ab":-0.50}',
        '{"b": "é\u0041", "aa": false, "a": 10.250}',
        '{"a":true}',
    ]
    while len(texts) < 20_000:
        characters = list(rng.choice(seed_texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(characters) + 1)
            inserted = rng.choices(
                '{}[]",:\\/ \t\n\x00\ufeff-+.0e1a', k=rng.randrange(2)
            )
            characters[pos : pos + rng.randrange(2)] = inserted
        texts.add("".join(characters))

    parsed = documents(spark, texts)
    df = parsed.with_texts(to_nullable_schema("a string"), "found")
    actual = values(df.select("text", parsed.is_well_formed(), "found.a"))
    assert [row for row in actual if row[1:] != parse_strict_json(row[0])] == []


def test_fields_match_by_exact_name_and_nesting_level(spark):
    texts = [
        '{"A": "x"}',
        '{"other": {"a": "x"}}',
        '{"b": "{\\"c\\": 1}"}',
        '{"b": [{"c": 1}]}',
    ]
    schema = to_nullable_schema("a string, b struct<c: string>")
    df = documents(spark, texts).with_texts(schema, "found")
    assert set(values(df, "found IS NOT NULL", "found.a", "found.b.c")) == {
        (True, None, None)
    }


def test_long_field_is_not_truncated(spark):
    long_value = 'x\\"' * 200_000
    schema = to_nullable_schema("a string, b string")
    df = documents(spark, [f'{{"a": "{long_value}", "b": 1.0}}']).with_texts(
        schema, "found"
    )
    assert values(df, "length(found.a)", "found.b") == [(400_000, "1.0")]


def test_null_field_exists_but_has_no_value(spark):
    parsed = documents(spark, ['{"a": null}', '{"a": 0}', "{}"])
    result_df = parsed.rows.select("text", parsed.has("a"), parsed.has_value("a"))
    assert values(result_df) == [
        ('{"a": 0}', True, True),
        ('{"a": null}', True, False),
        ("{}", False, False),
    ]


def test_json_type_returns_json_type_names(spark):
    expected = {
        '"1"': "string",
        "1": "number",
        "1.5e300": "number",
        "false": "boolean",
        "null": "null",
        "[]": "array",
        '{"a": []}': "object",
    }
    parsed = documents(spark, expected)
    assert (
        dict(values(parsed.rows.select("text", json_type(F.parse_json("text")))))
        == expected
    )
