"""Connected components of a similarity graph, without enumerating all pairs in candidate groups.

A group is a bucket or a posting list: two nodes can only be similar if they share one. Each member
is first compared with its group's centre, which resolves a group of near-duplicates in linear time.
Groups that still span several components are processed iteratively. Each pass samples leaders,
compares them with the members of other components, and removes them. Each pass allows more leaders,
until every group is a single component or empty. A pair is skipped only if it is already connected,
so the components are exactly those of an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.union_find import UnionFind
from tideline.operators.skew import LookupTable
from tideline.sources.scratch import materialize

# Approximate comparisons per member in the first pass, and the growth factor for each later pass.
_FIRST_QUOTA, _QUOTA_GROWTH = 16, 16
_MEMBERS_PER_SLICE = 256
# Probing this many members of a dense group is nearly always enough to find more than two matches.
_INITIAL_PROBE_SIZE = 8


def link_groups(
    members: DataFrame,
    may_link: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    couples: DataFrame | None = None,
) -> UnionFind:
    """Cluster the similar nodes in the materialized `members` (`group`, `node`, `traits`).

    The member with the smallest `traits` is its group's centre. `may_link` is a cheap prefilter on
    two members' `traits` that every similar pair must pass in at least one group. `verify` filters
    node pairs (`a`, `b`) to the similar ones, and never receives the same pair twice. Groups of two
    may be passed as `couples` (with `a` < `b`) instead.
    """
    components = UnionFind(members.sparkSession)
    pairs = _build_candidate_pairs(_with_group_centres(members), may_link)
    seen_pairs = materialize(
        pairs if couples is None else pairs.union(couples).distinct()
    )
    components.union(verify(seen_pairs))
    quota = _FIRST_QUOTA
    while True:
        members_with_roots = materialize(components.find(members))
        unresolved = LookupTable(_find_unresolved_groups(members_with_roots), ["group"])
        if unresolved.rows.isEmpty():
            return components
        flagged = materialize(
            _sample_leaders(unresolved.join_to(members_with_roots), quota)
        )
        pairs = _build_candidate_pairs(_pair_with_leaders(flagged), may_link)
        new_pairs = materialize(pairs.join(seen_pairs, ["a", "b"], "left_anti"))
        components.union(verify(new_pairs))
        if unresolved.rows.where(F.col("outsiders") > quota).isEmpty():
            return components
        members = flagged.where("stays").select("group", "node", "traits")
        seen_pairs = seen_pairs.union(new_pairs)
        quota = quota * _QUOTA_GROWTH


def split_sparse(
    members: DataFrame,
    may_link: Callable[[Column, Column], Column],
    small_group_members: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split candidates into explicit pairs (`couples` for `link_groups`) and high-degree nodes.

    `members` must be materialized as for `link_groups`, with the group size in `count`. In a group
    formed by chance collisions, few pairs pass `may_link`, which must be symmetric. A node with at
    most two matches in each group has its pairs listed and needs no passes in `link_groups`. Every
    matching pair is either listed or connects two high-degree nodes.

    Members probe a few others in their group first, then progressively more, and finally all. A
    node stops once it has more than two matches, so a group of near-duplicates costs a few pairs
    per member regardless of its size. Additional `small_group_members` are compared with their
    whole group at once, and need no `count` or materialization.
    """
    max_group_size = members.agg(F.max("count")).first()[0] or 0
    probe_size = _INITIAL_PROBE_SIZE
    sliced = members.select(
        "group", "node", "traits", _assign_slice(probe_size).alias("slice")
    )
    if small_group_members is not None:
        sliced = sliced.union(
            small_group_members.select("group", "node", "traits", F.lit(0))
        )
    matches = materialize(_find_matches_within_slice(sliced, may_link))
    while probe_size < max_group_size:
        targets = members.where(F.col("count") > probe_size)
        probes = targets.join(_find_high_degree_nodes(matches), "node", "left_anti")
        probe_size *= _QUOTA_GROWTH
        matches = matches.union(
            materialize(_find_matches(probes, targets, may_link, probe_size))
        )
    dense_nodes = _find_high_degree_nodes(matches)
    edges = matches.join(dense_nodes, "node", "left_anti").selectExpr(
        "node", "stack(2, low, high) AS end"
    )
    pairs = edges.select(
        F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")
    )
    return pairs.distinct(), dense_nodes


def join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` of the materialized `nodes` for both sides, as `a_<column>` and `b_<column>`.

    These are plain shuffle joins, so adaptive execution handles the skew from high-degree centres.
    """
    for side in "ab":
        renamed = [F.col(name).alias(f"{side}_{name}") for name in columns]
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *renamed), side)
    return pairs


def _assign_slice(slice_size: int) -> Column:
    """Hash each member to a slice of its group, with about `slice_size` members per slice."""
    return F.pmod(F.xxhash64("group", "node"), F.ceil(F.col("count") / slice_size))


def _find_matches_within_slice(
    members: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Find each member's matches within its own `slice`, in the format of `_find_matches`.

    Both sides of the self-join reuse one shuffle.
    """
    # Renaming columns before the join would make its sides differ, and each would be shuffled.
    pairs = members.alias("guest").join(
        members.alias("seat").hint("merge"), ["group", "slice"]
    )
    columns = (
        "guest.node",
        "guest.traits",
        "seat.node AS host",
        "seat.traits AS host_traits",
    )
    return _count_matches(pairs.selectExpr("group", *columns), may_link)


def _find_matches(
    probes: DataFrame,
    targets: DataFrame,
    may_link: Callable[[Column, Column], Column],
    probe_size: int,
) -> DataFrame:
    """Compare each probe node with about `probe_size` targets in its group.

    Returns the match count (`partners`) and the smallest and largest matching node (`low`, `high`).
    In a group of at most `probe_size` members, each probe is compared with every target once.
    """
    slice_size = min(probe_size, _MEMBERS_PER_SLICE)
    n_slices = F.ceil(F.col("count") / slice_size)
    slice_id = _assign_slice(slice_size)
    probe_slices = F.sequence(
        slice_id, slice_id + F.least(n_slices, F.lit(-(-probe_size // slice_size))) - 1
    )
    probe_rows = probes.withColumn("stop", F.explode(probe_slices)).withColumn(
        "slice", F.col("stop") % n_slices
    )
    target_rows = targets.withColumn("slice", slice_id)
    target_rows = target_rows.selectExpr(
        "group", "slice", "node AS host", "traits AS host_traits"
    )
    return _count_matches(probe_rows.join(target_rows, ["group", "slice"]), may_link)


def _count_matches(
    pairs: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    is_match = F.expr("node <> host") & may_link(F.col("traits"), F.col("host_traits"))
    matches = pairs.where(is_match)
    return matches.groupBy("group", "node").agg(
        F.count("*").alias("partners"),
        F.min("host").alias("low"),
        F.max("host").alias("high"),
    )


def _find_high_degree_nodes(matches: DataFrame) -> DataFrame:
    return materialize(matches.where("partners > 2").select("node").distinct())


def _build_candidate_pairs(
    pairs: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    endpoints = F.least("node", "leader.node").alias("a"), F.greatest(
        "node", "leader.node"
    ).alias("b")
    candidates = pairs.where(may_link(F.col("traits"), F.col("leader.traits")))
    return candidates.select(*endpoints).where("a <> b").distinct()


def _with_group_centres(members: DataFrame) -> DataFrame:
    centres = members.groupBy("group").agg(
        F.min(F.struct("traits", "node")).alias("leader")
    )
    return LookupTable(centres, ["group"]).join_to(members)


def _find_unresolved_groups(members_with_roots: DataFrame) -> DataFrame:
    """Find groups with members outside their largest component, counted in `outsiders`."""
    return (
        members_with_roots.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(
            F.ceil(F.sum("count") / _MEMBERS_PER_SLICE).alias("slices"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max_by("root", "count").alias("main_root"),
        )
        .where("outsiders > 0")
    )


def _sample_leaders(members: DataFrame, quota: int) -> DataFrame:
    """Flag this pass's leaders (`leads`) and the members left for the next pass (`stays`).

    If at most `quota` members are outside the largest component, they all become leaders and this
    is the group's last pass. Otherwise leaders are sampled by hash. A node has the same hash in all
    its groups, so that they mostly generate the same pairs.
    """
    is_outside = F.col("root") != F.col("main_root")
    is_last_pass = F.col("outsiders") <= quota
    sample_key = F.pmod(F.xxhash64("node", F.lit(quota)), 2**40) / 2**40
    is_leader = F.when(is_last_pass, is_outside).otherwise(
        sample_key * F.col("outsiders") < quota
    )
    flags = {
        "is_outside": is_outside,
        "leads": is_leader,
        "stays": ~is_last_pass & ~is_leader,
    }
    return members.withColumns(flags).drop("main_root", "outsiders")


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each leader with its group's members in other components, joining by slice.

    Leaders in the largest component only join to members outside it; other leaders join to all.
    """
    sides = F.when(F.col("is_outside"), F.lit([True, False])).otherwise(F.lit([True]))
    leaders = (
        members.where("leads")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("side", F.explode(sides))
        .select(
            "group", "slice", "side", F.struct("node", "root", "traits").alias("leader")
        )
    )
    join_keys = {
        "slice": F.pmod(F.xxhash64("node"), "slices"),
        "side": F.col("is_outside"),
    }
    pairs = members.withColumns(join_keys).join(leaders, ["group", "slice", "side"])
    return pairs.where(F.col("root") != F.col("leader.root"))
