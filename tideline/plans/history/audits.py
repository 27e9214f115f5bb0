"""History table audits: field changes, integrity checks and reconciliation with profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import get_matching_labels
from tideline.operators.grouping import union_by_name
from tideline.plans.history.periods import end_at, start_at, user_timeline
from tideline.plans.profiles.changes import IS_ENGLISH
from tideline.schemas import VERSION_END, VERSION_KEY

AUDITED_FIELDS = (
    "email",
    "first_name",
    "last_name",
    "subscription_level",
    "preferences.language",
    "preferences.notifications",
)


def find_field_changes(
    history: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return one row per string field that changed between a user's consecutive versions."""
    versions = history.select(*VERSION_KEY, *fields)
    field_names = versions.columns[len(VERSION_KEY) :]

    def build_change(name: str) -> Column:
        old, new = F.col("before")[name], F.col(name)
        return F.struct(
            F.lit(name).alias("field"), old.alias("old_value"), new.alias("new_value")
        )

    return (
        user_timeline(versions)
        .distinct()
        .with_previous("before", *field_names)
        .rows.where("before IS NOT NULL")
        .select(*VERSION_KEY, F.inline(F.array(*map(build_change, field_names))))
        .where("NOT old_value <=> new_value")
    )


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Return one row per version and integrity violation.

    A version is flagged if it is duplicated ('repeated'), ends at or before its start ('inverted'),
    overlaps the next version ('overlap') or ends before the next version starts ('gap').
    """
    versions = (
        user_timeline(history.select(*VERSION_KEY, *VERSION_END))
        .collapse(
            F.count("*").alias("copies"),
            *[F.max(name).alias(name) for name in VERSION_END],
        )
        .with_next("after", start_at().alias("start"))
        .rows
    )
    end, next_start = end_at(), F.col("after.start")
    violation_conditions = {
        "repeated": F.col("copies") > 1,
        "inverted": end <= start_at(),
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "gap": end < next_start,
    }
    return versions.select(
        *VERSION_KEY,
        F.explode(get_matching_labels(violation_conditions)).alias("finding"),
        next_start["record_ts"].alias("next_start_ts"),
    )


def compare_with_profiles(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reconcile each user's current profile with their open history versions.

    For users with a profile, the status is 'match' if an open version has the same source record,
    'outdated' if a different English version is open, 'language_changed' if only non-English
    versions are open, and 'orphan' if none is open.
    For users without a profile, it is 'missing' if an English version is open, else 'filtered'.
    """
    record_key = ["user_id", "source.topic_partition", "source.record_offset"]
    open_versions = history.where("end_ts IS NULL").select(
        *record_key, start_at().alias("version"), F.expr(IS_ENGLISH).alias("is_english")
    )
    record_summaries = (
        union_by_name(
            open_versions.distinct(),
            profiles.select(*record_key, F.lit(True).alias("has_profile")),
        )
        .groupBy("user_id", "topic_partition", "record_offset")
        .agg(
            F.count("version").alias("versions"),
            F.bool_or("is_english").alias("is_english"),
            F.bool_or("has_profile").alias("has_profile"),
        )
    )
    is_match = F.expr(
        "has_profile AND versions > 0 AND topic_partition IS NOT NULL AND record_offset IS NOT NULL"
    )
    open_version_count = F.sum("versions")
    has_english = F.bool_or("is_english")
    status_with_profile = (
        F.when(open_version_count == 0, "orphan")
        .when(F.bool_or(is_match), "match")
        .when(has_english, "outdated")
        .otherwise("language_changed")
    )
    status = (
        F.when(F.bool_or("has_profile"), status_with_profile)
        .when(has_english, "missing")
        .otherwise("filtered")
    )
    return record_summaries.groupBy("user_id").agg(
        open_version_count.alias("open_versions"), status.alias("status")
    )
