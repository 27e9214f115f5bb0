"""Tests for suffix array ordering and substring deduplication against a brute-force window scan."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, replace_words, sort_rows, generate_text
from tests.rows import create_df, values
from tideline.llm import repeats, sample_sort
from tideline.llm.arrays import dense_ranks, from_binary, lexicographic_argsort
from tideline.llm.blocks import store_in_blocks, deserialize_block
from tideline.llm.repeats import remove_repeats
from tideline.llm.suffix_array import map_sorted_suffixes


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(2**63 if n is None else n, (text or "").encode()) for n, text in rows]
    first_doc_by_window = {}
    for doc_key, text in sorted(texts):
        for start in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[start : start + window], doc_key)
    results = []
    for (doc_id, _), (doc_key, text) in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            removed[start : start + window] |= (
                first_doc_by_window[text[start : start + window]] < doc_key
            )
        span_bounds = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, "u1")[~removed].tobytes()
        results.append(
            (doc_id, len(text), span_bounds[::2], span_bounds[1::2], retained_bytes)
        )
    return sort_rows(results)


def run_remove_repeats(spark, rows: list[tuple], window: int) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), window)
    return values(result, "doc_id", "n_bytes", "spans.start", "spans.stop", "kept")


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(sample_sort, "RANGE_RECORDS", 400)


def test_suffixes_are_globally_sorted_into_balanced_partitions(spark, many_ranges):
    depth, rng = 30, random.Random(0)
    texts = [bytes(rng.choices(b"\x00a\xff", [1, 12, 1], k=300 + n)) for n in range(12)]
    texts += [b"a" * 1_500, b"ab" * 200, b"abc" * 100]
    blocks = store_in_blocks(
        create_df(spark, "text binary", [(text,) for text in texts]), 700
    )

    def select_suffixes(rows):
        return {"place": np.arange(len(from_binary(rows["text"]).values) - depth + 1)}

    def build_suffix_table(suffixes):
        columns = {
            name: suffixes[name].astype(np.int64)
            for name in ("stretch", "block", "place")
        }
        return pa.table(columns | {"turn": np.arange(len(suffixes["place"]))})

    schema = "stretch long, block long, place long, turn long"
    suffixes_df = map_sorted_suffixes(
        blocks, depth, select_suffixes, [], build_suffix_table, schema
    )
    actual = values(suffixes_df, "stretch", "turn", "block", "place")
    text_by_block = {
        n: b"".join(deserialize_block(data)["text"].to_pylist())
        for n, data in values(blocks.rows)
    }
    expected = [
        t[n : n + depth]
        for t in text_by_block.values()
        for n in range(len(t) - depth + 1)
    ]
    assert [
        text_by_block[block][offset : offset + depth] for *_, block, offset in actual
    ] == sorted(expected)
    assert (
        max(row_index for _, row_index, *_ in actual)
        < 1_000
        < expected.count(b"a" * depth)
    )


def test_repeated_passages_duplicates_and_edge_cases_match_brute_force(strained):
    passage = generate_text("passage", 300)
    long_text = generate_text("long", 12_000)
    unicode_text = generate_text("accents", 40, "é 日 🙂 ñ".split())
    texts = [
        None,
        "",
        "short",
        "short",
        passage[:49],
        passage[:49],
        passage[100:150],
        passage,
    ]
    texts += [
        passage,
        f"{generate_text(1, 20)} {passage[300:900]}|{passage[:50]}",
        passage[49:100],
    ]
    texts += [replace_words(passage, n, 2 * n) for n in range(5, 150, 9)]
    texts += [
        f"ä{unicode_text}é",
        f"Ĥ{unicode_text}è",
        "z" * 70_000,
        "z" * 60,
        f"{generate_text(2, 30)} " * 3,
    ]
    texts += [
        long_text,
        replace_words(long_text, 6_000),
        generate_text(3, 9)[-25:] + generate_text(4, 9)[:25],
    ]
    rows = [
        *enumerate(texts),
        (-2, generate_text(3, 9)),
        (-1, generate_text(4, 9)),
        (None, passage[:80] + "!"),
    ]
    rows += [
        (500, generate_text(5, 40)),
        (500, generate_text(5, 40)),
        (500, generate_text(5, 30)),
        (None, generate_text(6, 30)),
    ]
    assert run_remove_repeats(strained, rows, 50) == brute_force_remove_repeats(
        rows, 50
    )


def test_dense_overlaps_across_partition_boundaries(spark, many_ranges):
    rng = random.Random(0)
    rows = [
        (n * 37 % 150, "".join(rng.choices("ab", [3, 1], k=n % 90))) for n in range(150)
    ]
    assert run_remove_repeats(spark, rows, 12) == brute_force_remove_repeats(rows, 12)


def test_passage_matching_only_its_own_copies_skips_suffix_sort(spark, monkeypatch):
    sorted_bytes = []

    def spy_map_sorted_suffixes(blocks, *args):
        sorted_bytes.append(blocks.size)
        return map_sorted_suffixes(blocks, *args)

    monkeypatch.setattr(repeats, "map_sorted_suffixes", spy_map_sorted_suffixes)
    passage = generate_text("passage", 3_000)
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, f"({passage[1_000:1_080]})")]
    assert run_remove_repeats(spark, rows, 50) == brute_force_remove_repeats(rows, 50)
    assert 0 < sum(sorted_bytes) < 400


@pytest.mark.parametrize(
    "bits", [(0,), (3, 0, 2), (64,), (54, 54), (40, 36, 24), (64, 64, 1)]
)
@pytest.mark.parametrize("count", [0, 1, 1_000])
def test_argsort_and_dense_ranks_match_tuple_order_for_any_bit_width(bits, count):
    rng = random.Random(0)
    value_pools = [
        [0, 2**width - 1, *(rng.getrandbits(width) for _ in range(6))] for width in bits
    ]
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
    columns = np.array(rows, np.uint64).reshape(count, len(bits)).T
    ranks = {row: rank for rank, row in enumerate(sorted(set(rows)))}
    assert lexicographic_argsort(*columns).tolist() == sorted(
        range(count), key=rows.__getitem__
    )
    assert dense_ranks(*columns).tolist() == [ranks[row] for row in rows]


def test_empty_corpus(spark):
    assert run_remove_repeats(spark, [], 50) == []
