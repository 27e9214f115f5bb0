"""Sample users for development datasets and link related accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.text import trim_and_lower_ascii
from tideline.operators.components import connected_components
from tideline.operators.skew import LookupTable
from tideline.plans.profiles.changes import with_payload_fields
from tideline.sources.scratch import materialize

# Producers use this reserved top-level domain as a placeholder for missing email addresses.
PLACEHOLDER_DOMAIN = ".invalid"


def is_sampled(fraction: float, seed: int) -> Column:
    """Return whether `user_id` is in the sample. Sampling is hash-based and deterministic."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11) / 2**53
    )
    return F.col("user_id").isNotNull() & (normalized_hash < fraction)


def sample_feed(feed: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all changes for a fraction of users, plus truncates, which affect every user."""
    is_included = is_sampled(fraction, seed) | (
        F.col("_change_type") == schemas.TRUNCATE
    )
    return with_payload_fields(feed, "user_id").where(is_included).select(*feed.columns)


def link_accounts(history: DataFrame) -> DataFrame:
    """Group users connected by shared email addresses, using the minimum user id as `group_id`.

    Users who share an address are linked to one representative rather than pairwise, so the edge
    count never exceeds the row count, even if a third of all users share one address.
    """
    address = trim_and_lower_ascii("email")
    is_valid = address.contains("@") & ~address.endswith(PLACEHOLDER_DOMAIN)
    raw_emails = history.select("user_id", "email").distinct()
    emails = materialize(
        raw_emails.select("user_id", F.when(is_valid, address).alias("address"))
    )
    shared_emails = (
        emails.where("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("user_id").alias("a"), F.max("user_id").alias("last"))
        .where("a <> last")
        .drop("last")
    )
    edges = LookupTable(shared_emails, ["address"]).join_to(
        emails.withColumnRenamed("user_id", "b")
    )

    members = materialize(connected_components(edges.where("a <> b")))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = (
        LookupTable(groups, ["component"])
        .join_to(members)
        .withColumnRenamed("node", "user_id")
    )
    return (
        emails.select("user_id")
        .distinct()
        .join(linked, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
