"""Tests that sequence packing preserves every token and bin completion minimizes the bin count."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.rows import create_df, values
from tideline.llm import queries
from tideline.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from tideline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tideline.llm.tables import DOCUMENTS
from tideline.llm.vocabularies import WordVocabulary, read_vocabulary

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's 2024, ΟΔΟΣ İ é ́ no\xa0break wide\x1cfile 日本語 🙂 \xa0",
    "a<|endoftext|>b <|startoftext|>",
    "x" * 3_000,
    generate_text("long", 5_000),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def compute_optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count, using a subset DP that minimizes (bin count, last bin load)."""
    best = [(0, capacity)] + [(len(sizes) + 1, 0)] * (2 ** len(sizes) - 1)
    for subset, (num_bins, load) in enumerate(best):
        for item, size in enumerate(sizes):
            if not subset >> item & 1:
                candidate = (
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
                best[subset | 1 << item] = min(best[subset | 1 << item], candidate)
    return best[-1][0]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 15]), rng.choice([40, 50, 70]))
            for _ in range(10)
        ]
        bins = pack_sizes(sizes, 100, max_steps=10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert (
            bin_count_lower_bound(sizes, 100)
            <= len(bins)
            == compute_optimal_bin_count(sizes, 100)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert num_improved > 5


def test_returns_best_known_solution_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(pack_sizes(sizes, 100, max_steps=0))
        == len(best_fit_decreasing(sizes, 100))
        == 110
    )
    assert sorted(sum(pack_sizes(sizes, 100, max_steps=200), [])) == sorted(sizes)
    assert len(pack_sizes(sizes, 100, max_steps=10**5)) == 90
    assert pack_sizes([], 100, max_steps=10) == []


def test_packed_sequences_preserve_every_piece(spark, ids_of):
    capacity, rows = 64, list(
        enumerate(EDGE_CASE_TEXTS + [generate_text(n, n % 40) for n in range(200)])
    )
    rows += [(None, "no id"), rows[-1], (0, "another text")]
    pieces = tokenize_and_split(
        documents(spark, rows), queries.TOKENIZER, capacity, end_id=1
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces), capacity, group_size=200)
    sequences = assemble_sequences(packed_df).collect()

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert sequence.offsets[0] == 0 and sequence.length == len(ids) <= capacity
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + capacity]))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), capacity)
    )
    assert sum(sequence.length for sequence in sequences) > 0.97 * capacity * len(
        sequences
    )


def test_query_splits_only_long_documents(spark, tmp_path, ids_of):
    texts = [*EDGE_CASE_TEXTS, "a " * 4_095, "a " * 4_096]
    write_table(tmp_path, DOCUMENTS, enumerate(texts))
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(piece.tobytes()))
        for doc_id, ids in enumerate(np.array(ids_of(text), "<u4") for text in texts)
        for start, piece in ((n, ids[n : n + 4096]) for n in range(0, len(ids), 4096))
    ]
    pieces = queries.packed_pieces(spark, str(tmp_path))
    assert values(pieces, "doc_id", "piece", "start", "length", "ids_crc32") == expected


def test_unpackable_lengths_and_empty_tables(spark):
    packed_df = pack_pieces(
        create_df(spark, "length int", [(None,), (0,), (8,), (9,)]), capacity=8
    )
    assert values(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (8, 0),
        (9, None),
    ]
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), queries.TOKENIZER, 8, 1), 8
    ).isEmpty()


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordVocabulary(read_vocabulary("byte_bpe_50k.json"))
