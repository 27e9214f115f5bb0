"""Tests that line deduplication keeps one line per connected component, matching brute force."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    find_connected_components,
    documents,
    replace_words,
    sort_rows,
    make_jaccard_predicate,
    generate_text,
)
from tests.rows import create_df, values
from tests.work import measured
from tideline.llm import line_dedup
from tideline.llm.line_dedup import LineSimilarity, dedup_lines

SHINGLE_CHARS = LineSimilarity().shingle_chars


def brute_force_dedup_lines(rows: list[tuple]) -> list[tuple]:
    distinct_rows = sorted(
        {row for row in rows if row[1]}, key=lambda row: (row[0] is None, row[0])
    )
    lines = [
        (row, line_no, line)
        for row in distinct_rows
        for line_no, line in enumerate(row[1].split("\n"))
        if line.encode().strip()
    ]
    shingle_sets = [
        {s[n : n + SHINGLE_CHARS] for n in range(max(len(s) - SHINGLE_CHARS, 0) + 1)}
        for *_, s in lines
    ]
    labels = find_connected_components(shingle_sets, make_jaccard_predicate(80))
    removed = {entry[:2] for n, entry in enumerate(lines) if labels[n] != n}
    results = []
    for row in rows:
        doc_lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (row, line_no) not in removed
        ]
        results.append(
            (
                row[0],
                row[1] and "\n".join(retained_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


@pytest.fixture(scope="module")
def rows():
    banner = generate_text("banner", 60)
    long_text = generate_text("long", 20_000)
    chain_words = generate_text("trail", 200).split()
    unicode_text = generate_text("unicode", 50, "é ß 日 本 🙂 ж".split())
    texts = [None, "", "\n \n\r\n", "hi\nhi\n\nho\n", "hi", " hi"]
    texts += [long_text, f"own\n{replace_words(long_text, 19_000)}"]
    texts += [
        unicode_text,
        replace_words(unicode_text, 3),
        replace_words(banner, *range(0, 60, 5)),
    ]
    texts += [
        f"{generate_text(n, 9)}\n{replace_words(banner, n)}\n\nAll rights reserved"
        for n in range(60)
    ]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 60, 3)]
    return [
        *enumerate(texts),
        (None, "hi\nno id"),
        (900, "twice\ntwice"),
        (900, "twice\ntwice"),
    ]


def test_matches_brute_force_without_python_udfs(strained, rows, capsys):
    docs = documents(strained, rows)
    result = dedup_lines(docs)
    assert values(result, "doc_id", "text", "n_removed") == brute_force_dedup_lines(
        rows
    )
    assert result.columns == [*docs.columns, "n_removed"]
    assert set(values(result, "row", "lines", "removed")) == {("extra",) * 3}
    result.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "abcde"), (2, "abcd"), (3, "wxyz"), (4, "wxy")]
    result = dedup_lines(
        documents(spark, rows), LineSimilarity(1, 80, bands=8, band_rows=1)
    )
    assert values(result.where("n_removed > 0"), "doc_id", "text") == [(2, "")]


def test_deduplicates_short_boilerplate_differing_by_one_digit(spark):
    # A synthetic footer.
    footer = "Printed from the archive, page {} of the weekly garden bulletin"
    result = dedup_lines(documents(spark, [(n, footer.format(n)) for n in (1, 2)]))
    assert values(result, "doc_id", "text") == [(1, footer.format(1)), (2, "")]


def test_chance_bucket_collisions_are_excluded_from_linking(spark, monkeypatch):
    phrase = generate_text("phrase", 4)
    link_groups = line_dedup.link_groups
    linked_nodes = set()

    def spy_link_groups(members, *args):
        linked_nodes.update(values(members, "node"))
        return link_groups(members, *args)

    monkeypatch.setattr(line_dedup, "link_groups", spy_link_groups)
    texts = [f"{generate_text(n, 24)} {phrase}" for n in range(20_000)]
    texts += [replace_words(text, 5) for text in texts[:50]]
    result = dedup_lines(documents(spark, enumerate(texts)))
    assert values(result.where("n_removed > 0"), "doc_id") == list(
        range(20_000, 20_050)
    )
    assert len(linked_nodes) < 50


def test_lines_in_small_buckets_are_shuffled_once_per_bucket(strained):
    # Each group of four lines shares half its words, and therefore half its buckets.
    similarity = LineSimilarity(bands=72, band_rows=1)
    alphabet = [*map(chr, range(0x4E00, 0x5000))]
    texts = [
        f"{generate_text(n, 8, alphabet)} {generate_text(-1 - n // 4, 8, alphabet)}"
        for n in range(400)
    ]
    with measured(strained) as metrics:
        result = dedup_lines(documents(strained, enumerate(texts)), similarity)
    assert values(result, "doc_id", "text") == [*enumerate(texts)]
    # Each (line, bucket) row is shuffled once for counting and at most once more for pairing.
    assert metrics.rows_shuffled < 2 * len(texts) * similarity.bands


@pytest.mark.parametrize("sieve_words", [1, 2**18])
def test_finds_all_candidates_regardless_of_bucket_size_or_filter_saturation(
    strained, monkeypatch, sieve_words
):
    monkeypatch.setattr(line_dedup, "_SIEVE_WORDS", sieve_words)
    limit = line_dedup._SMALL_BUCKET_SIZE
    sizes = [1, 2, 3, 4] * 30 + [limit - 1, limit, limit + 1, 2 * limit] * 8
    bucket_ids = [bucket for bucket, size in enumerate(sizes) for _ in range(size)]
    signatures_df = create_df(
        strained, "node long, home long", enumerate(bucket_ids)
    ).selectExpr("node", "array(0L) AS signature", "array(xxhash64(home)) AS buckets")
    candidate_pairs, dense_groups = line_dedup._find_candidates(
        signatures_df, LineSimilarity(bands=1)
    )
    sparse_nodes = [
        node for node, bucket_id in enumerate(bucket_ids) if sizes[bucket_id] <= 3
    ]
    assert values(candidate_pairs) == [
        (a, b)
        for a, b in combinations(sparse_nodes, 2)
        if bucket_ids[a] == bucket_ids[b]
    ]
    expected_groups = signatures_df.where(~F.col("node").isin(sparse_nodes)).selectExpr(
        "buckets[0]", "node"
    )
    assert values(dense_groups, "group", "node") == values(expected_groups)


def test_exact_duplicate_lines_are_shuffled_once(strained):
    lines = [generate_text(n, 12) for n in range(200)]
    num_copies = 100
    text = "\n".join(lines)
    with measured(strained) as metrics:
        result = dedup_lines(documents(strained, enumerate([text] * num_copies)))
    assert values(result, "doc_id", "text") == [
        (0, text),
        *((n, "") for n in range(1, num_copies)),
    ]
    assert metrics.rows_shuffled < 1.5 * num_copies * len(lines)


def test_minhash_cap_preserves_signatures_even_for_repetitive_lines(spark):
    similarity = LineSimilarity()
    lines = [
        "a",
        "日本 🙂",
        "-" * 500,
        "-" * 500,
        "ha " * 3_000,
        generate_text("long", 5_000),
    ]
    lines += [
        generate_text(n, n) * repeats for n in range(1, 80) for repeats in (1, 3, 20)
    ]
    lines_df = create_df(
        spark, "node long, line string", [(lines.index(line), line) for line in lines]
    )
    capped_df = line_dedup._compute_capped_minhashes(lines_df, similarity)
    assert set(values(capped_df, "is_exact")) == {True, False}
    exact_df = line_dedup._build_lsh_columns(
        line_dedup._compute_exact_minhashes(lines_df, similarity), similarity
    )
    signature_rows = values(line_dedup._compute_band_keys(lines_df, similarity))
    flattened = [
        (node, num_copies, *signature, *buckets)
        for node, num_copies, signature, buckets in signature_rows
    ]
    assert flattened == values(exact_df.drop("is_exact"))


def test_deduplicates_repetitive_lines_regardless_of_length(spark):
    rows = [
        *enumerate(["-" * 6, "-" * 900, "ha " * 700, "ha " * 3, "ho " * 50, "ho " * 50])
    ]
    result = dedup_lines(documents(spark, rows))
    assert values(result, "doc_id", "text", "n_removed") == brute_force_dedup_lines(
        rows
    )


def test_session_conf_is_restored_after_error(spark):
    session = spark.newSession()
    session.conf.set("parquet.enable.dictionary", "true")
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), line_dedup._use_hash_tuned_conf(session):
        assert session.conf.get("parquet.enable.dictionary") == "true"
        assert session.conf.getAll != original_conf
        raise KeyError
    assert session.conf.getAll == original_conf


def test_empty_corpus(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shingles", [20, 300])
def test_lsh_recall_at_threshold_matches_estimate(spark, shingles):
    similarity, num_pairs = LineSimilarity(), 2_000
    lines = [
        generate_text(n, shingles)[: shingles + SHINGLE_CHARS - 1]
        for n in range(num_pairs)
    ]
    lines += [line[: -shingles // 5] for line in lines]
    lines_df = create_df(spark, "node long, line string", enumerate(lines))
    buckets = dict(
        values(line_dedup._compute_band_keys(lines_df, similarity), "node", "buckets")
    )
    num_matches = sum(
        not set(buckets[n]).isdisjoint(buckets[n + num_pairs]) for n in range(num_pairs)
    )
    assert num_matches / num_pairs == pytest.approx(similarity.recall(0.8), abs=0.01)
    assert similarity.recall(0.8) > 0.99 and similarity.recall(0.9) > 0.9999


@pytest.mark.parametrize("shingles", [5, 20, 300])
def test_pairs_at_threshold_pass_signature_filter(spark, shingles):
    similarity, num_pairs = LineSimilarity(), 2_000
    lines = [
        generate_text(n, shingles)[: shingles + SHINGLE_CHARS - 1]
        for n in range(num_pairs)
    ]
    lines += [line[: -shingles // 5] for line in lines]
    lines_df = create_df(spark, "node long, line string", enumerate(lines))
    signatures_df = line_dedup._compute_band_keys(lines_df, similarity)
    pairs_df = signatures_df.alias("a").join(
        signatures_df.alias("b"), F.expr(f"a.node + {num_pairs} = b.node")
    )
    is_similar = line_dedup._signatures_are_similar(
        F.col("a.signature"), F.col("b.signature"), similarity
    )
    assert pairs_df.where(is_similar).count() == num_pairs


def test_sort_based_jaccard_matches_set_based_jaccard(spark):
    text = generate_text("cut", 12, "é ß 日 🙂 a b".split())
    lines = [text[:n] for n in range(1, len(text))] + [
        text * 2,
        text * 3,
        "a" * 9,
        "a" * 90,
    ]
    shingle_sets = [
        {s[n : n + SHINGLE_CHARS] for n in range(max(len(s) - SHINGLE_CHARS, 0) + 1)}
        for s in lines
    ]
    pairs = [(a, b, lines[a], lines[b]) for a, b in combinations(range(len(lines)), 2)]
    pairs_df = create_df(spark, "a long, b long, a_line string, b_line string", pairs)
    expected = [
        (a, b)
        for a, b, *_ in pairs
        if make_jaccard_predicate(80)(shingle_sets[a], shingle_sets[b])
    ]
    assert (
        values(line_dedup._filter_similar_pairs(pairs_df, LineSimilarity())) == expected
    )
