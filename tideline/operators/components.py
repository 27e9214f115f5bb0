"""Connected components by iterative graph contraction.

In each pass, every node merges into the lowest-priority member of its neighbourhood. Random
priorities shrink any graph, even a single long chain, by a constant factor per pass (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020), so the total cost is a small
multiple of the first pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.skew import LookupTable
from tideline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the id of one member node."""
    return _label_components(materialize(edges.select("a", "b")), pass_number=0)


def _label_components(edges: DataFrame, pass_number: int) -> DataFrame:
    merge_targets = LookupTable(_choose_merge_targets(edges, pass_number), ["node"])
    remaining_edges = materialize(_contract_edges(edges, merge_targets))
    if remaining_edges.isEmpty():
        return merge_targets.rows.withColumnRenamed("target", "component")
    target_components = _label_components(
        remaining_edges, pass_number + 1
    ).withColumnRenamed("node", "target")
    labelled = LookupTable(target_components, ["target"]).join_to(
        merge_targets.rows, "left"
    )
    return labelled.select("node", F.coalesce("component", "target").alias("component"))


def _node_priority(node: str, pass_number: int) -> Column:
    # Input edges often form stars around their smallest node, so the first pass orders by node id
    # to contract those in one step.
    return (
        F.struct(F.xxhash64(F.lit(pass_number), node), node)
        if pass_number
        else F.col(node)
    )


def _choose_merge_targets(edges: DataFrame, pass_number: int) -> DataFrame:
    endpoints = F.explode(F.array("a", "b"))
    return (
        edges.withColumn("node", endpoints)
        .withColumn("candidate", endpoints)
        .groupBy("node")
        .agg(
            F.min_by("candidate", _node_priority("candidate", pass_number)).alias(
                "target"
            )
        )
    )


def _contract_edges(edges: DataFrame, merge_targets: LookupTable) -> DataFrame:
    def remap_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        joined = merge_targets.join_to(df.withColumnRenamed(endpoint, "node"))
        return joined.drop("node").withColumnRenamed("target", endpoint)

    remapped_edges = remap_endpoint(
        merge_targets.prepare(remap_endpoint(edges, "a")), "b"
    )
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return remapped_edges.where("a <> b").select(*endpoints).distinct()
