"""Schema evolution for a live history table: add new payload fields without a full refresh."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tideline import schemas
from tideline.functions.json import JsonDocuments
from tideline.operators import cdc
from tideline.operators.skew import repartition_scan
from tideline.plans.history.periods import with_validity_period
from tideline.plans.profiles import changes
from tideline.plans.profiles.tables import ProfileHistory, apply_commits
from tideline.sources import scratch
from tideline.sources.change_feed import ChangeFeed, filter_change_types
from tideline.sources.tables import to_nullable_schema
from tideline.streaming.commits import consume_commits
from tideline.streaming.scd import Scd2Table

_SCHEMA_EVOLUTION = "widening"
# The fields of an event's tiebreaker that identify its source row in the change feed.
_SOURCE_CHANGE_KEY = ["updates", *schemas.BRONZE_KEY, "_commit_version"]


@dataclass(frozen=True)
class NewColumn:
    """A string column extracted from the payload field at the dot-separated `path`.

    If `is_list` is set, the field must be an array of strings, which are joined with commas.
    """

    name: str
    path: str
    is_list: bool = False


class EvolvingHistory:
    """A history table that adds `columns` and `backfilled` after processing `switch_version`.

    Existing versions are then rewritten with values backfilled from the change feed rows that
    created them. Readers see the original schema until the rewrite completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[NewColumn],
        switch_version: int,
    ):
        new_fields = to_nullable_schema(
            "".join(f"`{c.name}` string, " for c in columns) + "backfilled boolean"
        )
        self.columns = columns
        self.switch_version = switch_version
        self.wide_schema = StructType([*schemas.HISTORY, *new_fields])
        self._wide_change = StructType([*changes.PROFILE_CHANGE, *new_fields])
        self._narrow = ProfileHistory(spark, f"{path}/narrow")
        self._wide = Scd2Table(
            spark, f"{path}/wide", self._wide_change, changes.HISTORY_CDC_CONFIG
        )
        self._progress = f"{path}/flow"

    def read(self) -> DataFrame:
        """Return all versions, including the new columns once the backfill has completed."""
        if not self._wide.latest.has(_SCHEMA_EVOLUTION):
            return self._narrow.read()
        versions = with_validity_period(
            self._wide.read(), F.col("start_at"), F.col("end_at")
        )
        return versions.to(self.wide_schema)

    def follow(self, bronze: ChangeFeed) -> None:
        """Process new bronze commits, evolving the schema at `switch_version` if still pending."""
        if not self._wide.latest.has(_SCHEMA_EVOLUTION):
            target = self._narrow.target
            apply_commits(
                bronze, self._progress, target, last_version=self.switch_version
            )
            self._widen(bronze.read(last_version=self.switch_version))
        consume_commits(bronze, self._progress, self._merge_wide)

    def _widen(self, feed: DataFrame) -> None:
        upserts = filter_change_types(
            repartition_scan(feed), schemas.INSERT, schemas.UPDATE_POSTIMAGE
        )
        is_update = F.col("_change_type") == schemas.UPDATE_POSTIMAGE
        with scratch.scope(feed.sparkSession):
            backfill_values = scratch.materialize(
                with_new_columns(upserts, self.columns)
                .withColumn("updates", is_update)
                .select(*_SOURCE_CHANGE_KEY, *[column.name for column in self.columns])
                .distinct()
            )
            narrow, wide = self._narrow, self._wide
            for source, target in (
                (narrow.closed, wide.closed),
                (narrow.latest, wide.latest),
            ):
                events = source.read().select(
                    "*", *[f"{cdc.TIE}.{name}" for name in _SOURCE_CHANGE_KEY]
                )
                upsert_values = backfill_values.withColumn(
                    cdc.OPERATION, F.lit(cdc.UPSERT)
                )
                backfilled = events.join(
                    upsert_values, [*_SOURCE_CHANGE_KEY, cdc.OPERATION], "left"
                )
                target.upsert(
                    backfilled.withColumn("backfilled", F.lit(True)), _SCHEMA_EVOLUTION
                )

    def _merge_wide(self, commits: DataFrame, write_id: str) -> None:
        parsed = changes.parse_changes(repartition_scan(commits)).where(
            changes.is_profile_change()
        )
        df = changes.with_source(with_new_columns(parsed, self.columns))
        df = df.withColumn("backfilled", F.lit(False)).select(*self._wide_change.names)
        self._wide.merge(scratch.materialize(df), write_id)


def with_new_columns(df: DataFrame, columns: Sequence[NewColumn]) -> DataFrame:
    """Add `columns` from the JSON in `value_str`. Missing or malformed values become null."""
    documents = JsonDocuments(df, "value_str")
    scalar_paths = [column.path.split(".") for column in columns if not column.is_list]
    parsed = (
        documents.with_texts(_build_payload_schema(scalar_paths), "_sent")
        if scalar_paths
        else documents.rows
    )
    values = [
        (
            F.array_join(documents.string_array(c.path), ",")
            if c.is_list
            else F.col(f"_sent.{c.path}")
        )
        for c in columns
    ]
    return parsed.select(
        *df.columns, *[v.alias(c.name) for v, c in zip(values, columns)]
    )


def _build_payload_schema(paths: Sequence[Sequence[str]]) -> StructType:
    schema = StructType()
    for name in dict.fromkeys(path[0] for path in paths):
        subpaths = [path[1:] for path in paths if path[0] == name]
        if any(subpaths) and not all(subpaths):
            raise ValueError(f"{name} can't be a column and hold another one")
        schema.add(
            name, _build_payload_schema(subpaths) if any(subpaths) else StringType()
        )
    return schema
