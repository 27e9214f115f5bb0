"""Tests that lookup joins match standard joins and keep partitions balanced."""

import pytest

from tests.rows import get_max_partition_rows, values
from tideline.operators.skew import LookupTable, repartition_scan

ROWS = 6000


def facts(spark):
    """Build a fact table where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, ROWS, 1, 8).selectExpr(key_expr, "id")


def table(spark):
    """Build a lookup table of even keys, with a narrower key type than the fact table."""
    return spark.range(0, ROWS, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_partition_skew(wide, how):
    lookup = LookupTable(table(wide), ["key"])
    joined_df = lookup.join_to(facts(wide), how)
    assert not lookup.is_small
    assert values(joined_df) == values(facts(wide).join(table(wide), "key", how))
    assert get_max_partition_rows(joined_df) < ROWS / 10


def test_broadcast_depends_on_measured_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    assert LookupTable(table(session).limit(10), ["key"]).is_small
    assert not LookupTable(table(session), ["key"]).is_small


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        LookupTable(table(spark), ["key"]).join_to(facts(spark), "full")


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    for num_partitions in (num_cores, 3 * num_cores):
        balanced_df = spark.range(0, ROWS, 1, num_partitions)
        assert repartition_scan(balanced_df, "id") is balanced_df
    skewed_df = spark.range(0, ROWS * num_cores, 1, num_cores).where(f"id < {ROWS}")
    assert (
        get_max_partition_rows(repartition_scan(skewed_df, "id"))
        < 1.1 * ROWS / num_cores
    )
