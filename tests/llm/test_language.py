"""Tests for language identification using per-language compression dictionaries."""

import pytest

from tests.llm.corpus import documents, generate_text
from tests.rows import values
from tideline.llm import queries
from tideline.llm.language import train_dictionaries, with_language
from tideline.llm.tables import DOCUMENTS

# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "bal cer din fos gur".split(),
    "bb": "schü ßen keit ung lich".split(),
    "cc": "да не по ст ов".split(),
}


def generate_language_text(lang: str, seed: object, num_words: int = 40) -> str:
    return generate_text(seed, num_words, SYLLABLES_BY_LANGUAGE[lang])


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(60)
    ]
    return documents(
        spark, rows + [(None, None, "dd"), (1, "", "ee"), (2, "unlabelled", None)]
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(training)


def test_dictionaries_are_bounded_and_ignore_duplicates_and_row_order(
    training, dictionaries
):
    assert list(dictionaries) == list(SYLLABLES_BY_LANGUAGE)
    assert train_dictionaries(training.union(training).repartition(3)) == dictionaries
    small_dictionaries = train_dictionaries(training, excerpts=4, excerpt_chars=10)
    assert max(len(sample.decode()) for sample in small_dictionaries.values()) <= 4 * 11


def test_classifies_unseen_texts_case_insensitively(spark, dictionaries):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(100, 110)
    ]
    rows += [(n, text.upper(), lang) for n, text, lang in rows]
    predictions = with_language(documents(spark, rows), dictionaries)
    assert set(
        values(predictions, "lang_pred = lang AND lang_accepted = lang AND score > 0.9")
    ) == {True}


def test_long_text_is_not_truncated(spark, dictionaries):
    text = f"{generate_language_text('aa', 1, 5_000)} {generate_language_text('bb', 1, 100_000)}"
    docs = documents(spark, [(None, text)] * 2)
    assert values(with_language(docs, dictionaries), "lang_pred") == ["bb", "bb"]


def test_tie_predicts_first_language_but_is_rejected(spark, dictionaries):
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    predictions = with_language(
        documents(spark, [(1, generate_language_text("aa", 0))]), identical_dictionaries
    )
    assert values(predictions, "lang_pred", "score", "margin", "lang_accepted") == [
        ("x", 0.5, 0, "und")
    ]


def test_texts_without_letters_and_empty_tables(spark, dictionaries):
    docs = documents(spark, [(1, None), (2, ""), (3, "12 + 3 …")])
    assert (
        values(with_language(docs, dictionaries), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert with_language(docs.limit(0), dictionaries).isEmpty()
    untrained_predictions = with_language(
        documents(spark, [(1, "bal")]), train_dictionaries(docs.limit(0))
    )
    assert values(untrained_predictions, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    held_out = queries.language_predictions(spark, sf_dir).where("held_out")
    is_correct = values(
        held_out.join(DOCUMENTS.read(spark, sf_dir), "doc_id"), "lang_pred = lang"
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
