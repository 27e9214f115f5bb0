"""One-off merges of a backlog or of quarantined changes into the current profiles."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.text import trim_and_lower_ascii
from tideline.operators import cdc
from tideline.plans.profiles.changes import (
    PROFILE_CDC_CONFIG,
    current_changes,
    parse_changes,
)
from tideline.plans.profiles.tables import CurrentProfiles, Quarantine
from tideline.sources.scratch import materialize
from tideline.sources.tables import ParquetTable


def merge_backlog(profiles: ParquetTable, feed: DataFrame) -> DataFrame:
    """Merge a change feed into a plain profile table and return each user's `action` and new row.

    The table stores no commit timestamps or tombstones, so a user's latest change is applied
    unless the stored row has a later event time. Truncates are ignored.
    """
    events = cdc.to_events(current_changes(parse_changes(feed)), PROFILE_CDC_CONFIG)
    latest = materialize(
        cdc.get_latest_events(
            events.where(~cdc.is_operation(cdc.TRUNCATE)), PROFILE_CDC_CONFIG.keys
        )
    )
    result = _compute_merge_result(profiles.read(), latest)
    profiles.rewrite(
        "merge",
        lambda target: _compute_merge_result(target, latest).where(
            "action <> 'deleted'"
        ),
    )
    return result


def _compute_merge_result(target: DataFrame, latest_events: DataFrame) -> DataFrame:
    values = F.struct(*[name for name in schemas.PROFILE.names if name != "user_id"])
    joined = target.select("user_id", values.alias("old")).join(
        latest_events.select("user_id", values.alias("new"), cdc.OPERATION),
        "user_id",
        "full",
    )
    action = (
        F.when(
            F.expr("new IS NULL OR old.source.record_ts > new.source.record_ts"), "kept"
        )
        .when(cdc.is_operation(cdc.DELETE), "deleted")
        .when(F.expr("old IS NULL"), "inserted")
        .otherwise("updated")
    )
    merged_row = F.expr(
        "CASE action WHEN 'kept' THEN old WHEN 'deleted' THEN NULL ELSE new END"
    )
    return (
        joined.where(F.expr("old IS NOT NULL") | cdc.is_operation(cdc.UPSERT))
        .withColumn("action", action)
        .withColumn("row", merged_row)
        .select("user_id", "action", "row.*")
    )


def is_english_variant() -> Column:
    """Return whether the language tag is any English variant, such as 'EN', ' en' or 'en-US'."""
    return trim_and_lower_ascii("preferences.language").rlike(r"^en(?:[-_]|\z)")


def release_quarantine(
    quarantine: Quarantine, profiles: CurrentProfiles, rule: Column
) -> DataFrame:
    """Merge quarantined changes that pass a relaxed `rule`, preserving their original sequence.

    Returns the users whose profile changed, with the `old` and `new` values as structs.
    The release is idempotent: a rerun finds no newer changes and returns no rows.
    """
    newer_events = materialize(profiles.advances(quarantine.held_changes().where(rule)))
    before, after = profiles.effect(newer_events)
    profiles.events.upsert(newer_events, f"release-{uuid.uuid4().hex}")
    profile = F.struct(*schemas.PROFILE.names, cdc.SEQUENCE, cdc.TIE)
    return (
        before.select("user_id", profile.alias("old"))
        .join(after.select("user_id", profile.alias("new")), "user_id", "full")
        .where("NOT old <=> new")
    )
