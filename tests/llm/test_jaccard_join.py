"""Tests that Jaccard join components match a brute-force comparison of all shingle set pairs."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    find_connected_components,
    documents,
    replace_words,
    sort_rows,
    make_jaccard_predicate,
    generate_text,
)
from tests.rows import values
from tideline.llm import jaccard_join
from tideline.llm.jaccard_join import (
    JaccardSimilarity,
    drop_near_duplicates,
    jaccard_components,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    long_text = generate_text("long", 30_000)
    words = generate_text("chain", 200).split()
    texts = [None, "", " \n", "", "Two Words", "two\twords", "two", "É a", "é a"]
    texts += [
        "la " * 50,
        "la " * 9,
        long_text,
        replace_words(long_text, 5, 29_000),
        long_text[: len(long_text) // 2],
    ]
    texts += [" ".join(words[n : n + 60]) for n in range(0, 60, 3)]
    # With 4-word shingles, a 17/20 overlap is exactly at the threshold and 16/19 is just below it.
    texts += [
        generate_text("tie", 23),
        generate_text("tie", 20),
        generate_text("miss", 22),
        generate_text("miss", 19),
    ]
    for seed in range(8):
        base_text = generate_text(seed, rng.randint(40, 120))
        texts += [
            replace_words(base_text, *rng.sample(range(60), rng.randint(0, 4)))
            for _ in range(14)
        ]
    rng.shuffle(texts)
    edge_cases = [
        (None, generate_text("tie", 23)),
        (None, "alone"),
        (None, None),
        (3, long_text),
        (500, "twice"),
    ]
    return [*enumerate(texts), *edge_cases, edge_cases[-1]]


def expected_components(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    return shingle_sets, find_connected_components(
        shingle_sets, make_jaccard_predicate(similarity.min_percent)
    )


def get_min_component_id(rows, labels, label):
    ids = [
        doc_id
        for (doc_id, _), row_label in zip(rows, labels)
        if row_label == label and doc_id is not None
    ]
    return min(ids, default=None)


def test_components_match_brute_force(strained, rows):
    similarity = JaccardSimilarity(shingle_words=4, min_percent=85)
    shingle_sets, labels = expected_components(rows, similarity)
    expected = [
        (doc_id, len(shingle_set), get_min_component_id(rows, labels, label))
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]
    assert values(
        jaccard_components(documents(strained, rows), similarity)
    ) == sort_rows(expected)


def test_keeps_one_unmodified_row_per_component(spark, rows):
    _, labels = expected_components(rows, JaccardSimilarity())
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = values(deduped_df, "doc_id", "text")
    assert set(actual) <= set(rows)
    assert [row[:1] for row in actual] == sort_rows(
        (get_min_component_id(rows, labels, n),) for n in set(labels)
    )


def test_empty_corpus(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_suffix_filter_bound_is_valid_and_often_tighter_than_size_bound():
    rng, tighter_count = np.random.default_rng(0), 0
    for _ in range(500):
        a, b = (np.unique(rng.integers(0, 40, rng.integers(30))) for _ in range(2))
        bound = jaccard_join._overlap_upper_bound(a, b, depth=2)
        assert bound >= len(set(a) & set(b))
        tighter_count += bound < min(len(a), len(b))
    assert tighter_count > 100
