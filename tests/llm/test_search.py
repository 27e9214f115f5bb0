"""Tests that the vector index matches brute-force top-k and prunes most pairs when possible."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns, write_table
from tests.rows import create_df, values
from tideline.llm import queries, search
from tideline.llm.annuli import NO_SCORE, Shard
from tideline.llm.tables import EMBEDDINGS

VECTORS_SCHEMA = "vec_id long, vector array<long>"
NON_FINITE_ROWS = [
    (50, [math.nan, 1.0]),
    (8, [math.inf]),
    (9, None),
    (100, [1.0, None]),
]


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (sum(map(math.prod, zip(query, v))), n) for n, v in rows if n != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return sorted(results)


def generate_clustered_vectors(count: int, cluster_std: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[np.arange(count) % 12] + rng.normal(0, cluster_std, (count, 8))
    ).astype(np.int64)


def test_sharded_search_handles_ties_duplicates_and_ragged_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "_QUERIES_PER_TASK", 40)
    vectors = [
        *generate_clustered_vectors(500, 150).tolist(),
        *[[900, 900, 0, 0, 0, 0, 0, 0]] * 300,
    ]
    vectors += [
        [],
        [0] * 8,
        [-3],
        [5_000, -1],
        *(generate_clustered_vectors(100, 900) // 40).tolist(),
    ]
    rows = [*enumerate(vectors), (1, vectors[1])]
    invalid_rows = [(None, [9_999]), (-1, None), (-2, [9_999, None]), (-3, [2**31])]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows + invalid_rows)
    )
    index = search.build_index(vectors_df, sample_rows=200, shard_values=8 * 100)
    assert max(values(index.rows.groupBy("shard").count(), "count")) == 100

    query_rows = [(n, vector) for n, vector in rows if n % 10 == 0 or 800 <= n < 804]
    result = index.search(
        vectors_df.where("vec_id % 10 <= 0 OR vec_id BETWEEN 800 AND 803"), k=5
    )
    assert values(result) == brute_force_top_k(rows, query_rows, 5)


def test_scores_are_exact_beyond_double_precision():
    rows = list(enumerate([[2**30, n % 3] for n in range(6)]))
    ids = np.arange(6)
    vectors = np.array([vector for _, vector in rows])
    shard = Shard(ids, vectors, vectors[:2].astype(float), annulus_rows=2)
    neighbor_ids, scores = shard.search(ids, vectors, np.full(6, NO_SCORE), k=2)
    hits = [
        (n, rank + 1, neighbor_ids[n, rank], scores[n, rank])
        for n in ids
        for rank in range(2)
    ]
    assert hits == brute_force_top_k(rows, rows, 2)


def test_bounds_prune_search_on_clustered_vectors():
    ids = np.arange(6_000)
    vectors = generate_clustered_vectors(6_000, 20)
    shard = Shard(ids, vectors, vectors[:12].astype(float), annulus_rows=64)
    _, scores = shard.search(ids[:100], vectors[:100], np.full(100, NO_SCORE), k=5)
    exact_scores = vectors[:100] @ vectors.T
    np.fill_diagonal(exact_scores, NO_SCORE)
    assert (scores == np.sort(exact_scores)[:, :-6:-1]).all()
    assert shard.scores_computed < 0.15 * exact_scores.size


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(0, [0.5, -0.001]), (7, [1.0, 1.0]), *NON_FINITE_ROWS],
            [(0, 1, 7, 128 * 256 - 256)],
        ),
        ([], []),
    ],
)
def test_query_rounds_down_and_returns_all_neighbors_when_fewer_than_k(
    spark, tmp_path, rows, expected
):
    write_table(tmp_path, EMBEDDINGS, rows)
    assert values(queries.nearest_vectors(spark, str(tmp_path))) == expected
