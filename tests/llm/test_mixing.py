"""Tests that source mixing meets its target proportions overall and in every output prefix."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, write_table
from tests.rows import create_df, values
from tideline.llm import queries
from tideline.llm.mixing import assign_round_robin_weights, mix_sources
from tideline.llm.tables import DOCUMENTS
from tideline.llm.words import word_count

WEIGHTS_SCHEMA = "source string, weight double"


def make_source_docs(source: str | None, count: int, first_id: int) -> list[tuple]:
    """Return document rows of one to nine words each, five on average."""
    return [(first_id + n, "w " * (1 + n % 9), None, source) for n in range(count)]


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark, tmp_path):
    rows = (
        make_source_docs("B", 9, 0)
        + make_source_docs("a", 90, 100)
        + make_source_docs("é", 900, 1_000)
        + make_source_docs(None, 360, 2_000)
    )
    write_table(
        tmp_path,
        DOCUMENTS,
        rows + [(None, None, None, "a"), (5_000, " \n", None, None)],
    )
    report = queries.source_mix(spark, str(tmp_path))
    assert values(report) == values(queries.source_mix(spark, str(tmp_path)))
    assert report.count() == len(rows) + 2
    assert report.where("taken > 3 * size OR taken % nullif(size, 0) > 0").isEmpty()

    # The 6795-word budget is split by weights 5, 2, 1, 5. "B" is capped at 135, then "a" at 1350.
    expected = {
        "B": (45, 135),
        "a": (450, 1_350),
        "é": (4_500, 885),
        None: (1_800, 4_425),
    }
    totals = report.groupBy("source", "source_size", "target").sum("taken").collect()
    for source, source_size, target, sampled_words in totals:
        assert (source_size, target) == pytest.approx(expected[source])
        assert abs(sampled_words - target) < 9
    assert 6_795 - 9 < sum(row[-1] for row in totals) <= 6_795


def test_every_prefix_matches_source_weights(wide):
    docs = documents(
        wide,
        make_source_docs("hot", 900, 0)
        + make_source_docs("rare", 45, 1_000)
        + make_source_docs("out", 9, 2_000),
    )
    weights = create_df(
        wide, WEIGHTS_SCHEMA, [("hot", 3.0), ("rare", 1.0), ("absent", 9.0)]
    )
    sampled_df = mix_sources(
        docs, word_count(F.col("text")), weights, budget=2_000
    ).documents()
    assert set(sampled_df.columns) == {*docs.columns, "finish_time"}

    words_by_source = Counter()
    sample_counts = Counter()
    ordered_docs = sampled_df.orderBy("finish_time").collect()
    for doc in ordered_docs:
        words_by_source[doc.source] += len(doc.text.split())
        assert (
            doc.finish_time
            == words_by_source[doc.source] / {"hot": 1_500, "rare": 500}[doc.source]
        )
        assert abs(words_by_source["hot"] - 3 * words_by_source["rare"]) <= 27
        assert (doc.epoch, doc.size) == (sample_counts[doc.doc_id], "extra")
        sample_counts[doc.doc_id] += 1
    assert 2_000 - 9 < words_by_source.total() <= 2_000
    hot_ids = [doc.doc_id for doc in ordered_docs if doc.source == "hot"]
    assert hot_ids != sorted(hot_ids)


def test_duplicate_rows_and_document_exceeding_budget(spark):
    docs = documents(
        spark, [(1, "one two", None, "a")] * 50 + [(2, "w " * 300_000, None, "b")]
    )
    mix = mix_sources(
        docs,
        word_count(F.col("text")),
        assign_round_robin_weights(docs, [1]),
        budget=40,
    )
    assert Counter(values(mix.report(), "doc_id", "taken")) == {
        (1, 2): 10,
        (1, 0): 40,
        (2, 0): 1,
    }


def test_empty_corpus(spark):
    docs = documents(spark, [])
    mix = mix_sources(
        docs, word_count(F.col("text")), assign_round_robin_weights(docs, [5, 2, 1])
    )
    assert mix.report().isEmpty() and mix.documents().isEmpty()
