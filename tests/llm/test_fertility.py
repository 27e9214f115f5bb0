"""Tests that text metrics match the tokenizers and low-quality text falls outside the bounds."""

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpus import documents, generate_text
from tests.rows import values
from tideline.llm import queries
from tideline.llm.fertility import (
    METRIC_COLUMNS,
    evaluate_quality,
    compute_text_metrics,
)
from tideline.llm.tables import LABELS
from tideline.llm.words import WORD_PATTERN

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
GREEK_SYLLABLES = "κα λο με νι πα ρο σι τα".split()


def expected_base_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a "] * 12 + ["A ", "é|", "\n", "\n", "\r", "\xa0", "🙂#", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        "a " * 8,
        generate_text("long", 100_000) + "\nend\nend",
    ]
    metrics_df = compute_text_metrics(documents(spark, enumerate(texts)))
    expected = [(n, *expected_base_counts(text or "")) for n, text in enumerate(texts)]
    assert values(metrics_df, "doc_id", *COUNT_COLUMNS) == expected


def test_fertility_matches_full_text_tokenization(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    scripts = {"The cat and the hat.": "latin", "日本語 ꙮ": "han", "1 2": "none"}
    scripts[generate_text(0, 400, GREEK_SYLLABLES)] = "greek"
    metrics_df = compute_text_metrics(
        documents(spark, enumerate(scripts)), [path]
    ).orderBy("doc_id")
    for (text, script), row in zip(scripts.items(), metrics_df.collect()):
        ids = tokenizer.encode(text)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        per_token = [
            len(text.replace(" ", "")) / len(ids),
            sum(tokenizer.is_byte(ids)) / len(ids),
        ]
        expected = [*per_token, entropy / math.log2(min(len(ids), 256))]
        assert ([row[name] for name in METRIC_COLUMNS], row.script) == (
            pytest.approx(expected),
            script,
        )


def test_quality_bounds_are_per_language_or_script(spark):
    clean = [(n, generate_text(n, 150), "aa") for n in range(40)]
    clean += [(n, generate_text(n, 150, GREEK_SYLLABLES), "bb") for n in range(40, 80)]
    clean += [
        (None, generate_text("x", 150, GREEK_SYLLABLES), None),
        (80, generate_text("y", 150), "rare"),
        clean[0],
    ]
    # Synthetic low-quality text: a garbled encoding, and one word repeated between all others.
    garbled = generate_text("z", 150).replace("a", "ꙮ")
    outliers = {
        -1: garbled,
        -2: generate_text("z", 60).replace(" ", " of of of of of of "),
        -3: clean[40][1],
    }
    base_failures = [
        (-4, None),
        (-5, ""),
        (-6, generate_text(0, 19)),
        (-7, f"{generate_text(0, 30)} " * 2),
    ]
    docs = documents(
        spark, clean + base_failures + [(n, text, "aa") for n, text in outliers.items()]
    )
    rejected = {
        row.doc_id: row for row in evaluate_quality(docs).where("NOT kept").collect()
    }
    assert {n: row.base_failed for n, row in rejected.items()} == {
        n: n < -3 for n in range(-7, 0)
    }
    assert "fallback_share" in rejected[-1].reasons
    assert "token_entropy" in rejected[-2].reasons
    assert "chars_per_token" in rejected[-3].reasons


def test_only_base_rules_apply_without_quality_bounds(spark):
    assert values(
        evaluate_quality(documents(spark, [(1, generate_text(0, 20))])), "kept"
    ) == [True]
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_bounds_keep_good_sample_documents_and_reject_bad_ones(
    spark, data_root
):
    sf_dir = str(data_root / "sf0.01")
    quality_df = queries.quality_verdicts(spark, sf_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        values(quality_df.join(LABELS.read(spark, sf_dir), "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_quality_bounds_reject_word_lists_symbol_spam_and_most_low_quality_text(
    spark, data_root
):
    sf_dir = str(data_root / "sf0.1")
    quality_df = queries.quality_verdicts(spark, sf_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        values(quality_df.join(LABELS.read(spark, sf_dir), "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.002 * (
        confusion_matrix[1, False] + confusion_matrix[1, True]
    )
    assert confusion_matrix[0, False] >= 0.85 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )
    assert values(quality_df.where("doc_id IN (128, 138, 641)"), "kept") == [False] * 3
