"""Tests for training the toxicity classifier on labels and evaluating it on unseen documents."""

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text
from tests.rows import create_df, values
from tideline.llm import queries
from tideline.llm.ftrl import Ftrl
from tideline.llm.tables import LABELS
from tideline.llm.toxicity import drop_toxic, train_toxicity, with_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed: int) -> tuple[str, int]:
    """Return a synthetic (text, label). "zorg" is toxic; "you" and "quux" only as "you ... quux"."""
    endings = [
        "Zorgish!",
        f"you {generate_text(seed, 1)} quux",
        "quux or so, you",
        *["", "fine"] * 2,
    ]
    return f"{generate_text(seed, 25)} {endings[seed % 7]}", int(seed % 7 < 2)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, example(n)[0]) for n in range(3_000)] + [
        (None, "zorg"),
        (-1, None),
        (5, "again"),
    ]
    labels = [(n, example(n)[1]) for n in range(3_000)] + [
        (None, 1),
        (-1, 1),
        (3, None),
        (0, 0),
    ]
    return train_toxicity(
        documents(spark, docs), create_df(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_unseen_documents_by_words_and_skip_grams(spark, model):
    unseen_ids = range(5_000, 5_200)
    scored_df = with_toxicity(
        documents(spark, [(n, example(n)[0]) for n in unseen_ids]), model
    )
    assert values(scored_df, "doc_id", "predicted") == [
        (n, example(n)[1]) for n in unseen_ids
    ]


def test_l1_regularization_yields_sparse_weights(model):
    assert 0 < len(model.weights) < 200


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, long_text),
        (5, long_text + " “ZORGISH”" * 100),
    ]
    docs = documents(spark, rows + [(None, "zorgish")] * 2)
    scored_df = with_toxicity(docs, model)
    assert values(scored_df.where("doc_id < 4"), "score") == [0, 0, 0]
    assert values(scored_df.where("predicted = 1 AND score <= 1"), "doc_id") == [
        None,
        None,
        5,
    ]
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.schema == docs.schema
    assert values(non_toxic_df, "doc_id", "score") == [
        (n, "extra") for n in (1, 2, 3, 4)
    ]


def test_empty_labels_or_documents_yield_no_toxic_predictions(spark):
    docs = documents(spark, [(1, "zorg")])
    empty_model = train_toxicity(docs, create_df(spark, LABELS_SCHEMA, []))
    assert values(with_toxicity(docs, empty_model), "score", "predicted") == [(0, 0)]
    assert with_toxicity(docs.limit(0), empty_model).isEmpty()


def test_two_ftrl_updates_match_manual_calculation():
    examples = [(np.array([0, 2]), np.array([1, 0.1]))] * 2
    weights = Ftrl(alpha=1, beta=1, l1=0.2, l2=0, epochs=1).fit(
        examples, np.ones(2), dimensions=3
    )
    first_weight = (0.5 - 0.2) / (1 + 0.5)
    gradient = 1 / (1 + np.exp(-first_weight)) - 1
    norm = np.hypot(0.5, gradient)
    z_accumulator = -0.5 + gradient - (norm - 0.5) * first_weight
    assert weights.tolist() == [
        pytest.approx((-z_accumulator - 0.2) / (1 + norm)),
        0,
        0,
    ]


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    held_out = queries.toxicity_scores(spark, sf_dir).where("held_out")
    outcomes = values(
        held_out.join(LABELS.read(spark, sf_dir), "doc_id"), "toxic", "predicted"
    )
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_positives) >= 0.98
    # Label noise limits recall: 5% of the toxic labels are on junk text with no toxic words.
    assert true_positives / (true_positives + false_negatives) >= 0.93
