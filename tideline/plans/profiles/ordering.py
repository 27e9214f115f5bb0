"""Event ordering diagnostics: late-arriving changes and deletes that have no effect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.columns import is_true
from tideline.operators.timeline import Timeline, running_max
from tideline.plans.bronze.state import ROW_CHANGES
from tideline.plans.profiles.changes import IS_ENGLISH, with_payload_fields
from tideline.sources.change_feed import filter_change_types
from tideline.sources.scratch import materialize

_FEED_ROW_KEY = (*schemas.BRONZE_KEY, "commit_version")


def find_late_changes(feed: DataFrame) -> DataFrame:
    """Find inserts whose user already has a later event time in an earlier commit.

    Rows are sorted by event time within a commit, so only an earlier commit can make a row late.
    """
    inserts = with_payload_fields(
        filter_change_types(feed, schemas.INSERT), "user_id"
    ).where("user_id IS NOT NULL")
    inserts = inserts.withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES)
    inserts = materialize(inserts.select(*_FEED_ROW_KEY, "user_id", "record_ts"))
    return (
        Timeline.of(
            inserts, ["user_id"], ["commit_version", "record_ts", *schemas.BRONZE_KEY]
        )
        .distinct()
        .look_back(newest_seen_ts=running_max(F.col("record_ts")))
        .rows.where("record_ts < newest_seen_ts")
        .selectExpr(
            *inserts.columns,
            "newest_seen_ts",
            "(unix_micros(newest_seen_ts) - unix_micros(record_ts)) DIV 1000 AS late_ms",
        )
    )


def classify_deletes(feed: DataFrame) -> DataFrame:
    """Classify each delete by its `effect` on the current profiles.

    A delete is 'effective' unless it has no user id ('unusable'), never reaches that table
    ('no_language', 'quarantined'), or the user has a later English message as of its commit
    ('stale').
    """
    parsed = with_payload_fields(
        filter_change_types(feed, *ROW_CHANGES), "user_id", "preferences"
    )
    effect = (
        F.when(F.col("user_id").isNull(), "unusable")
        .when(F.col("preferences.language").isNull(), "no_language")
        .when(~F.expr(IS_ENGLISH), "quarantined")
    )
    changes = materialize(
        parsed.withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES).select(
            *_FEED_ROW_KEY,
            "user_id",
            effect.alias("effect"),
            (F.col("change_type") == schemas.DELETE).alias("deletes"),
            (-F.unix_micros("record_ts")).alias("age"),
        )
    )
    # Sort newest first within a commit, so a delete's running max covers that commit's later messages.
    order_by = ["commit_version", "age", *schemas.BRONZE_KEY, "deletes"]
    english_deletes = (
        Timeline.of(
            changes.where("effect IS NULL").drop("effect"), ["user_id"], order_by
        )
        .distinct()
        .look_back(latest=running_max(-F.col("age")))
        .rows.where("deletes")
    )
    is_stale = is_true(F.col("latest") > -F.col("age"))
    classified = english_deletes.withColumn(
        "effect", F.when(is_stale, "stale").otherwise("effective")
    )
    columns = [*_FEED_ROW_KEY, "user_id", "effect"]
    excluded_deletes = (
        changes.where("deletes AND effect IS NOT NULL").select(*columns).distinct()
    )
    return classified.select(*columns).unionByName(excluded_deletes)
