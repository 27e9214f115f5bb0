"""Tests that each pipeline stage's output feeds the next. "zorg" is a synthetic toxic word."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, write_table
from tests.rows import values
from tideline.llm.tables import DOCUMENTS, LABELS
from tideline.sources.scratch import get_checkpoint_dir

FOOTER = "All rights reserved by whoever wrote this"
CLEAN_DOC_IDS = range(120)
TOXIC_DOC_IDS = range(200, 240)
COPY, REWRAPPED, EMPTY, NULL = 300, 301, 302, 303


def corpus() -> list[tuple]:
    texts = {n: f"{generate_text(n, 60)}\n{FOOTER}" for n in CLEAN_DOC_IDS}
    texts |= {n: f"{generate_text(n, 30)} zorg zorgs\n{FOOTER}" for n in TOXIC_DOC_IDS}
    # The rewrapped text has the words of document 1, but none of its lines is a near-duplicate.
    words = generate_text(1, 60).split()
    rewrapped = "\n".join(" ".join(words[n : n + 6]) for n in range(0, 60, 6))
    texts |= {COPY: texts[0], REWRAPPED: rewrapped, EMPTY: "", NULL: None}
    texts[None] = generate_text("no id", 60)
    sources = ["a", "b", "b", "c", "c", None]
    return [
        (doc_id, text, "aa", sources[n % 6], text and len(text) or None)
        for n, (doc_id, text) in enumerate(texts.items())
    ]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    stage_inputs = []
    write_table(corpus_dir, DOCUMENTS, corpus())
    write_table(
        corpus_dir,
        LABELS,
        [
            (n, 1, int(n in TOXIC_DOC_IDS))
            for n in (*CLEAN_DOC_IDS, *TOXIC_DOC_IDS)
            if n % 4
        ],
    )

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = corpus_pipeline.STAGES
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(run)) for name, run in stages],
        )
        result = corpus_pipeline.run(spark, str(corpus_dir))
    return dict(zip(dict(stages), [*stage_inputs[1:], result]))


def test_each_filter_removes_only_expected_content(outputs):
    ids = {name: set(values(docs, "doc_id")) for name, docs in outputs.items()}
    assert ids["toxicity"] == {*CLEAN_DOC_IDS, COPY, REWRAPPED, EMPTY, NULL, None}
    assert ids["toxicity"] - ids["line_dedup"] == {COPY}
    assert ids["line_dedup"] - ids["ngram_jaccard_join"] == {REWRAPPED}
    deduped_df = outputs["line_dedup"]
    assert values(deduped_df.where(f"contains(text, '{FOOTER}')"), "doc_id") == [0]
    assert deduped_df.where("n_chars <> length(text)").isEmpty()


def test_intermediate_stages_preserve_document_schema(outputs):
    assert [docs.schema for docs in list(outputs.values())[:-1]] == [
        DOCUMENTS.schema
    ] * 4


def test_every_sampled_document_is_packed(outputs):
    mixed_df = outputs["source_mixing"]
    packed_df = outputs["best_fit_packing"]
    source_counts = Counter(values(mixed_df, "source"))
    for source, weight in {"a": 5, "b": 2, "c": 1, None: 5}.items():
        assert source_counts[source] == pytest.approx(121 * weight / 13, abs=1)
    assert values(packed_df, "doc_id") == values(mixed_df, "doc_id")
    assert packed_df.where("octet_length(ids) <> 4 * length").isEmpty()
    assert len(set(values(packed_df, "sequence_id"))) == -(
        -sum(values(packed_df, "length")) // 4096
    )


def test_empty_corpus_leaves_one_checkpoint_per_stage(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS, [])
    write_table(tmp_path, LABELS, [])
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"), "tideline")
    existing_paths = set(checkpoint_dir.glob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(checkpoint_dir.glob("*")) - existing_paths) == len(
        corpus_pipeline.STAGES
    )
