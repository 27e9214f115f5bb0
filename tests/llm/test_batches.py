"""Tests that compare the NumPy helpers row by row against pure Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm.arrays import SparseTable, from_binary, slice_batches
from tideline.llm.hashing import hash_windows
from tideline.llm.parcels import (
    numbers_from_bytes,
    numbers_to_bytes,
    get_record_senders,
    decode_messages,
    encode_messages,
)
from tideline.llm.sample_sort import compute_tuple_sort_keys
from tideline.llm.words import ascii_lower, find_words, hash_ngrams

fast_settings = settings(deadline=None, database=None, max_examples=60)
texts = st.lists(
    st.none() | st.text("aAbé\x00 \t\n\x0b\x1c\xa0", max_size=30), max_size=6
)
numbers = st.integers(0, 300) | st.integers(0, 2**64 - 1)


def assert_one_to_one(items, hashes):
    assert len(items) == len(hashes)
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@fast_settings
@given(texts)
def test_word_splitting_and_ngram_hashing_match_python(rows):
    column = pa.array(["sliced off", *rows], pa.string())[1:]
    words = find_words(ascii_lower(from_binary(column)))
    expected = [(row or "").encode().lower().split() for row in rows]
    assert words.dictionary().to_pylist() == sum(expected, [])
    assert np.diff(words.offsets).tolist() == [len(row) for row in expected]
    assert_one_to_one(sum(expected, []), words.hashes().values.tolist())
    skip_grams = [pair for row in expected for pair in zip(row, row[2:])]
    assert_one_to_one(skip_grams, hash_ngrams(words.hashes(), (0, 2)).values.tolist())


@fast_settings
@given(st.text("ab\x00", max_size=90), st.integers(1, 50))
def test_window_hashes_match_only_for_equal_windows(text, width):
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    assert_one_to_one(
        windows, hash_windows(np.frombuffer(text.encode(), "u1"), width).tolist()
    )


def test_slice_batches_preserves_all_rows_intact():
    rows = [b"x" * 30, None, b"y" * 4, b"z" * 4, b"", b"w" * 4]
    slices = slice_batches([pa.record_batch({"text": rows})], max_bytes=10)
    assert [batch["text"].to_pylist() for batch in slices] == [rows[:1], rows[1:]]


@fast_settings
@given(st.dictionaries(numbers, st.integers(1, 9)), st.lists(numbers))
def test_sparse_table_matches_dict_with_zero_default(entries, extra_keys):
    table = SparseTable(
        np.array(list(entries), "u8"), np.array(list(entries.values()), int)
    )
    lookup_keys = [*entries, *extra_keys]
    assert table[np.array(lookup_keys, "u8")].tolist() == [
        entries.get(key, 0) for key in lookup_keys
    ]


@fast_settings
@given(
    st.lists(st.lists(st.tuples(st.integers(0, 2), numbers)), min_size=1, max_size=4)
)
def test_messages_round_trip_for_any_integer_width(records_by_sender):
    columns = [np.array(sent, "u8").reshape(-1, 2).T for sent in records_by_sender]
    messages = pa.concat_tables(
        encode_messages(s, dest, {"n": n}) for s, (dest, n) in enumerate(columns)
    )
    addresses = np.repeat(
        messages["address"].to_numpy(), messages["records"].to_numpy()
    )
    decoded = zip(
        get_record_senders(messages).tolist(),
        addresses.tolist(),
        decode_messages(messages, "n")["n"].tolist(),
    )
    assert sorted(decoded) == sorted(
        (s, *record) for s, sent in enumerate(records_by_sender) for record in sent
    )


@fast_settings
@given(st.lists(st.tuples(numbers, numbers, numbers)))
def test_tuple_sort_keys_preserve_order_and_survive_serialization(rows):
    keys = compute_tuple_sort_keys(*np.array(rows, "u8").reshape(-1, 3).T)
    assert [rows[n] for n in np.argsort(keys)] == sorted(rows)
    assert_one_to_one(rows, numbers_from_bytes(numbers_to_bytes(keys)).tolist())
