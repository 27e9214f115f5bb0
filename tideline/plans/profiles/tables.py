"""Profile tables, and the flow that parses the change feed once and fans it out to them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.operators.skew import repartition_scan
from tideline.plans.history.periods import with_validity_period
from tideline.plans.profiles import changes
from tideline.sources.change_feed import ChangeFeed, filter_version_range
from tideline.sources.scratch import materialize
from tideline.sources.tables import ParquetTable
from tideline.streaming.commits import consume_commits
from tideline.streaming.flows import Target, fan_out, run_flow
from tideline.streaming.scd import Scd1Table, Scd2Table
from tideline.streaming.totals import RunningTotals


def apply_feed(
    feed: DataFrame, checkpoint_path: str, *targets: Target, strict: bool = False
) -> None:
    """Parse a stream of bronze changes and write it to `targets`.

    With `strict`, malformed JSON or a field that can't be cast fails the run before the batch
    is written to any target.
    """
    write_batch = partial(_parse_and_write_batch, targets, strict)
    run_flow(
        feed.drop("record_key", "record_value"), checkpoint_path, Target(write_batch)
    )


def apply_commits(
    bronze: ChangeFeed,
    checkpoint_path: str,
    *targets: Target,
    strict: bool = False,
    **options: int,
) -> None:
    """Like `apply_feed`, but process whole commits, as required by tables with their own change feed.

    `options` are passed to `consume_commits`.
    """
    consume_commits(
        bronze,
        checkpoint_path,
        partial(_parse_and_write_batch, targets, strict),
        **options,
    )


def _parse_and_write_batch(
    targets: Sequence[Target], strict: bool, batch: DataFrame, write_id: str
) -> None:
    # The raw payload dominates the row size, and only the rejects table needs it.
    invalid_payload = F.expr("if(fault IS NULL, NULL, value_str)")
    parsed = changes.parse_changes(
        repartition_scan(batch.drop("record_key", "record_value"))
    )
    parsed = parsed.withColumn("value_str", invalid_payload)
    if strict:
        fan_out(changes.fail_on_parse_error(parsed), write_id, targets)
    elif len(targets) > 1 or targets[0].rereads:
        fan_out(parsed, write_id, targets)
    else:
        targets[0].write(targets[0].select(parsed), write_id)


class CurrentProfiles(Scd1Table):
    """SCD1 table of each user's latest English profile. Load with `apply_commits` if `has_feed`."""

    def __init__(self, spark: SparkSession, path: str, has_feed: bool = False):
        version_col = "_commit_version" if has_feed else None
        super().__init__(
            spark, path, changes.PROFILE_CHANGE, changes.PROFILE_CDC_CONFIG, version_col
        )
        self.target = Target(self.merge, changes.current_changes)

    def read_feed(self, first_version: int | None = None) -> DataFrame:
        """Return profile inserts, updates and deletes, starting at bronze commit `first_version`."""
        return filter_version_range(self.feed.read(), first_version)


class ProfileHistory(Scd2Table):
    """SCD2 table of all profile versions. Load with `apply_commits` if `has_feed`."""

    def __init__(self, spark: SparkSession, path: str, has_feed: bool = False):
        version_col = "_commit_version" if has_feed else None
        super().__init__(
            spark, path, changes.PROFILE_CHANGE, changes.HISTORY_CDC_CONFIG, version_col
        )
        self.target = Target(self.merge, changes.history_changes, rereads=True)

    def read(self) -> DataFrame:
        """Return the profile versions, conformed to `schemas.HISTORY`."""
        return with_validity_period(
            super().read(), F.col("start_at"), F.col("end_at")
        ).to(schemas.HISTORY)

    def read_feed(self, first_version: int | None = None) -> DataFrame:
        """Return history inserts, updates and deletes, starting at bronze commit `first_version`."""
        feed = filter_version_range(self.feed.read(), first_version)
        periods = with_validity_period(feed, F.col("start_at"), F.col("end_at"))
        return periods.select(*schemas.HISTORY.names, "_change_type", "_commit_version")


class Quarantine(ParquetTable):
    """Table of all changes with a non-English language, including deletes and update images."""

    # Prefix the commit columns to show that they come from the source change feed.
    COMMIT_NAMES = {name: f"profiles_cdf{name}" for name in schemas.COMMIT.names}

    def __init__(self, spark: SparkSession, path: str):
        commit_fields = schemas.rename_fields(schemas.COMMIT, Quarantine.COMMIT_NAMES)
        super().__init__(
            spark, path, StructType([*schemas.SOURCE, *schemas.PROFILE, *commit_fields])
        )
        self.target = Target(self.append, _to_quarantine_rows)

    def held_changes(self) -> DataFrame:
        """Return the quarantined profile changes in the input schema of the profile tables."""
        feed_names = {
            prefixed: name for name, prefixed in Quarantine.COMMIT_NAMES.items()
        }
        df = self.read().withColumnsRenamed(feed_names)
        return changes.history_changes(
            df.withColumn("record_id", F.lit(None).cast("string"))
        )


class SegmentCounts:
    """Incremental counts of current profiles by subscription level and notification channel.

    Each batch subtracts the profiles it replaces and adds the new ones, so cost scales with
    batch size. Only a truncate requires a full scan of the profiles.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Shuffle and store only the columns needed to determine each profile's segment.
        required_cols = ("user_id", "subscription_level", "preferences")
        excluded_cols = [
            name for name in changes.PROFILE_CHANGE.names if name not in required_cols
        ]
        cdc_config = replace(changes.PROFILE_CDC_CONFIG, except_columns=excluded_cols)
        self.profiles = Scd1Table(
            spark, f"{path}/profiles", changes.PROFILE_CHANGE, cdc_config
        )
        self.counts = RunningTotals(
            spark,
            f"{path}/counts",
            "subscription_level string, notifications string, profile_count bigint",
            {"profile_count": F.sum},
        )
        self.target = Target(self._merge, changes.current_changes)

    def read(self) -> DataFrame:
        """Return the counts for non-empty segments."""
        return self.counts.read().where("profile_count > 0")

    def _merge(self, batch: DataFrame, write_id: str) -> None:
        # Write profiles last, so a retry after a failure between the writes sees the same state.
        if self.profiles.events.has(write_id):
            return
        newer_events = materialize(self.profiles.advances(batch))
        before, after = self.profiles.effect(newer_events)
        self.counts.add(
            _to_segment_deltas(before, -1).unionByName(_to_segment_deltas(after, 1)),
            write_id,
        )
        self.profiles.events.upsert(newer_events, write_id)


def _to_quarantine_rows(parsed: DataFrame) -> DataFrame:
    quarantined = changes.with_source(parsed.where(changes.IS_NOT_ENGLISH))
    return quarantined.withColumnsRenamed(Quarantine.COMMIT_NAMES).select(
        *schemas.SOURCE.names, *schemas.PROFILE.names, *Quarantine.COMMIT_NAMES.values()
    )


def _to_segment_deltas(events: DataFrame, delta: int) -> DataFrame:
    return events.select(
        "subscription_level",
        "preferences.notifications",
        F.lit(delta).alias("profile_count"),
    )
