"""Profile jobs over the `bronze_changes` and `stored_profiles` datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.grouping import union_by_name
from tideline.operators.numbering import number_rows
from tideline.operators.skew import repartition_scan
from tideline.plans.profiles import merges, ordering
from tideline.plans.profiles.changes import flat_profile_columns, parse_changes
from tideline.plans.profiles.export import TopicExport
from tideline.plans.profiles.tables import (
    CurrentProfiles,
    ProfileHistory,
    Quarantine,
    SegmentCounts,
    apply_commits,
    apply_feed,
)
from tideline.plans.quality.tables import RejectedChanges
from tideline.sources.change_feed import ChangeFeed
from tideline.sources.datasets import BRONZE_CHANGES, STORED_PROFILES
from tideline.sources.scratch import new_scratch_path
from tideline.sources.tables import ParquetTable


def profile_changes_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each change feed row into a typed profile change with lineage columns."""
    parsed = parse_changes(_read_feed(spark, data_dir))
    flat = parsed.select(
        "parsed", *flat_profile_columns(), *schemas.SOURCE.names, *schemas.COMMIT.names
    )
    return flat.withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES)


def profiles_scd1(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the change feed into an SCD Type 1 table of each user's current English profile.

    The change with the latest message timestamp wins, regardless of arrival order. Deletes and
    truncates remove profiles, and invalid payloads are written to a rejects table.
    """
    root = root or new_scratch_path(spark, "profiles")
    profiles = CurrentProfiles(spark, f"{root}/profiles")
    rejects = RejectedChanges(spark, f"{root}/profiles_rejects")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    apply_feed(feed, f"{root}/flows/profiles", profiles.target, rejects.target)
    source_cols = ("topic_partition", "record_offset", "record_ts", "ingest_time")
    return profiles.read().select(
        *flat_profile_columns(), *[f"source.{name}" for name in source_cols]
    )


def profiles_scd2(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the change feed into an SCD Type 2 table of profile versions and validity periods.

    A late-arriving change splits the version that was valid at its timestamp. A delete closes
    a version without opening a new one.
    """
    root = root or new_scratch_path(spark, "history")
    history = ProfileHistory(spark, f"{root}/profiles_scd2")
    rejects = RejectedChanges(spark, f"{root}/profiles_scd2_rejects")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    apply_feed(feed, f"{root}/flows/profiles_scd2", history.target, rejects.target)
    return history.read().select(
        *flat_profile_columns(),
        "source.topic_partition",
        "source.record_offset",
        *schemas.VERSION_START,
        *schemas.VERSION_END,
    )


def profiles_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream non-English changes into the quarantine table so that they are not lost."""
    root = root or new_scratch_path(spark, "quarantine")
    quarantine = Quarantine(spark, f"{root}/profiles_quarantine")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    apply_feed(feed, f"{root}/flows/profiles_quarantine", quarantine.target)
    return quarantine.read().select(
        *schemas.SOURCE.names,
        *flat_profile_columns(),
        *Quarantine.COMMIT_NAMES.values(),
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay quarantined changes, accepting all English variants, and return the changed profiles."""
    root = root or new_scratch_path(spark, "release")
    profiles = CurrentProfiles(spark, f"{root}/profiles")
    quarantine = Quarantine(spark, f"{root}/profiles_quarantine")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    apply_feed(
        feed,
        f"{root}/flows/profiles_and_quarantine",
        profiles.target,
        quarantine.target,
    )
    return merges.release_quarantine(
        quarantine, profiles, merges.is_english_variant()
    ).selectExpr(
        "user_id",
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS action",
        "old.source.record_offset AS old_offset",
        "new.source.record_offset AS new_offset",
        "new.preferences.language",
    )


def profiles_merge_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored profiles and return the merge action for each user."""
    root = root or new_scratch_path(spark, "merge")
    seed_path = STORED_PROFILES.path(data_dir)
    profiles = ParquetTable(
        spark, f"{root}/stored_profiles", schemas.PROFILE, seed_path
    )
    return merges.merge_backlog(profiles, _read_feed(spark, data_dir)).select(
        "user_id",
        "action",
        "email",
        "subscription_level",
        "preferences.notifications",
        "source.record_offset",
        "source.record_ts",
    )


def profiles_change_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a change feed of each commit's inserts, updates and deletes to the current profiles."""
    root = root or new_scratch_path(spark, "profile_feed")
    profiles = CurrentProfiles(spark, f"{root}/profiles", has_feed=True)
    apply_commits(
        _open_seeded_bronze(spark, data_dir, root),
        f"{root}/flows/profiles",
        profiles.target,
    )
    change_feed = profiles.read_feed().withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES)
    return change_feed.select(
        "commit_version",
        "user_id",
        "change_type",
        "email",
        "subscription_level",
        "source.record_offset",
        "source.record_ts",
    )


def history_change_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a change feed of the SCD2 versions that each commit opens, closes, splits or removes.

    A consumer with a snapshot of the history at a given commit needs only later rows to catch up.
    """
    root = root or new_scratch_path(spark, "history_feed")
    history = ProfileHistory(spark, f"{root}/profiles_scd2", has_feed=True)
    apply_commits(
        _open_seeded_bronze(spark, data_dir, root),
        f"{root}/flows/history",
        history.target,
    )
    change_feed = history.read_feed().withColumnsRenamed(schemas.PLAIN_COMMIT_NAMES)
    return change_feed.select(
        "commit_version",
        "change_type",
        *schemas.VERSION_KEY,
        *schemas.VERSION_END,
        "email",
        "subscription_level",
        "source.record_offset",
    )


def profiles_topic_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    topic: str = "profiles-export",
) -> DataFrame:
    """Export the stored profiles to `root` as topic messages, and return the messages and rejects.

    Profiles that would violate the message schema are rejected along with their violation reasons.
    """
    export = TopicExport(spark, root or new_scratch_path(spark, "export"), topic)
    export.refresh(STORED_PROFILES.read(spark, data_dir))
    messages = export.messages.read().selectExpr(
        "string(key) AS user_id",
        "key AS record_key",
        "string(value) AS value_str",
        "'' AS reasons",
    )
    return union_by_name(messages, export.held_back.read().select("user_id", "reasons"))


def stream_segment_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain streaming counts of current profiles by subscription level and notification channel."""
    root = root or new_scratch_path(spark, "segments")
    segments = SegmentCounts(spark, f"{root}/segments")
    apply_feed(
        BRONZE_CHANGES.stream(spark, data_dir),
        f"{root}/flows/segments",
        segments.target,
    )
    return segments.read()


def profiles_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored profiles by descending message timestamp and add the total count."""
    profiles = STORED_PROFILES.read(spark, data_dir).select(
        "user_id",
        "email",
        "subscription_level",
        "preferences.*",
        "source.record_ts",
        "source.record_offset",
    )
    numbered = number_rows(profiles, F.desc_nulls_last("record_ts"), F.asc("user_id"))
    return numbered.rows.withColumn(
        "profile_count", F.lit(numbered.size).cast("bigint")
    )


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile messages that were committed after a newer message for the same user."""
    return ordering.find_late_changes(_read_feed(spark, data_dir))


def delete_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bronze delete by whether it could remove a profile and, if not, why."""
    return ordering.classify_deletes(_read_feed(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(BRONZE_CHANGES.read(spark, data_dir))


def _open_seeded_bronze(spark: SparkSession, data_dir: str, root: str) -> ChangeFeed:
    return ChangeFeed(spark, f"{root}/profiles_bronze", BRONZE_CHANGES.path(data_dir))
