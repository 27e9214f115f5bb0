"""Tests that linking finds the exact connected components with few pairwise comparisons."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import find_connected_components
from tests.rows import create_df, values
from tests.work import measured
from tideline.llm.linking import link_groups, split_sparse
from tideline.llm.union_find import UnionFind


def find_roots(union_find: UnionFind, spark, num_nodes: int) -> list[int]:
    return [
        root for _, root in values(union_find.find(spark.range(num_nodes).toDF("node")))
    ]


def test_union_find_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(59, n) for n in range(41, 60)]]
    union_find = UnionFind(spark)
    union_find.union(create_df(spark, "a long, b long", edges))
    assert find_roots(union_find, spark, 61) == [0] * 40 + [40] + [41] * 19 + [60]


def test_links_large_group_with_outlier_pivot(spark):
    # Nodes are 1-D points, similar if at most 1 apart: an outlier, a cluster and an attached chain.
    points = [-9] + [0] * 1_000 + list(range(1, 6)) + [20, 21, 30]
    members = create_df(spark, "node long, traits int", enumerate(points)).withColumn(
        "group", F.lit(7)
    )
    comparison_counts = Counter()

    def verify(pairs_df):
        candidate_pairs = values(pairs_df, "a", "b")
        comparison_counts.update(candidate_pairs)
        edges = [(a, b) for a, b in candidate_pairs if abs(points[a] - points[b]) <= 1]
        return create_df(spark, "a long, b long", edges)

    union_find = link_groups(members, lambda *_: F.lit(True), verify)
    assert find_roots(union_find, spark, len(points)) == find_connected_components(
        points, lambda a, b: abs(a - b) <= 1
    )
    assert max(comparison_counts.values()) == 1
    assert len(comparison_counts) < 40 * len(points)


def test_split_sparse_emits_pairs_across_slices_and_leaves_dense_clusters(spark):
    # 1-D points as above: a dense cluster, a chain, 200 pairs and singletons.
    points = (
        [0] * 4 + [10, 11, 12] + [*range(100, 1_100, 5)] * 2 + [*range(2_000, 4_000, 5)]
    )
    members = create_df(spark, "node long, traits int", enumerate(points))
    members = members.withColumns({"group": F.lit(7), "count": F.lit(len(points))})
    candidate_pairs, dense_nodes = split_sparse(members, lambda a, b: F.abs(a - b) <= 1)
    assert set(values(candidate_pairs)) == {
        (4, 5),
        (5, 6),
        *((n, n + 200) for n in range(7, 207)),
    }
    assert values(dense_nodes) == [0, 1, 2, 3]


@pytest.mark.parametrize("crowd, loners", [(200, 0), (2_500, 0), (400, 400)])
def test_detects_dense_cluster_from_few_pairs_per_member(spark, crowd, loners):
    points = [0] * crowd + [*range(1, loners + 1)] + [-1, -1]
    members = create_df(spark, "node long, traits int", enumerate(points))
    members = members.withColumns({"group": F.lit(7), "count": F.lit(len(points))})
    match_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def are_equal(a, b):
        match_count.add(int(a == b))
        return a == b

    candidate_pairs, dense_nodes = split_sparse(members, are_equal)
    assert set(values(candidate_pairs)) == {(len(points) - 2, len(points) - 1)}
    assert values(dense_nodes) == list(range(crowd))
    assert match_count.value < 30 * crowd


def test_small_groups_are_paired_in_one_shuffle(strained):
    # Groups of three; only the first two groups contain a matching pair.
    small_groups = strained.range(300).selectExpr(
        "id DIV 3 AS group", "id AS node", "id AS traits"
    )
    members_with_count = small_groups.where("group = 0").withColumn("count", F.lit(3))
    with measured(strained) as metrics:
        candidate_pairs, dense_nodes = split_sparse(
            members_with_count,
            lambda a, b: (a + b).isin(1, 7),
            small_groups.where("group > 0"),
        )
    assert values(candidate_pairs) == [(0, 1), (3, 4)] and dense_nodes.isEmpty()
    assert metrics.rows_shuffled < 310
