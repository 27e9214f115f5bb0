"""Distributed union-find on DataFrames, using parallel hooking and path compression.

Each root adjacent to a smaller root is hooked under the smallest, and pointer jumping flattens the
trees. A root that neither hooks nor is hooked in one pass hooks in the next, so the number of
passes is logarithmic. Minima are pre-aggregated, and both sides of each join are materialized,
which lets adaptive query execution split the skewed partitions of a very large set across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.scratch import materialize


class UnionFind:
    """Disjoint sets of integers, initially singletons. A set's root is its smallest member."""

    def __init__(self, spark: SparkSession):
        self._parents = (
            spark.range(0).selectExpr("id AS child", "id AS parent").limit(0)
        )

    def find(self, df: DataFrame, node: str = "node", root: str = "root") -> DataFrame:
        """Return `df` with the root of each `node` in the column `root`."""
        joined = df.join(self._parents, F.col(node) == F.col("child"), "left")
        return joined.withColumn(root, F.coalesce("parent", node)).drop(
            "child", "parent"
        )

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing `a` and `b` for every edge."""
        while not (edges := self._between_roots(edges)).isEmpty():
            new_parents = edges.groupBy(F.col("b").alias("child")).agg(
                F.min("a").alias("parent")
            )
            self._parents = _compress_paths(
                self._parents.unionByName(materialize(new_parents))
            )

    def _between_roots(self, edges: DataFrame) -> DataFrame:
        root_edges = self.find(self.find(edges.select("a", "b"), "a", "a"), "b", "b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return materialize(root_edges.where("a <> b").select(*endpoints).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent until every parent is a root."""
    while True:
        grandparents = parents.selectExpr("child AS parent", "parent AS grandparent")
        joined = materialize(parents.join(grandparents, "parent", "left"))
        parents = joined.select(
            "child", F.coalesce("grandparent", "parent").alias("parent")
        )
        if joined.where("grandparent IS NOT NULL").isEmpty():
            return parents
