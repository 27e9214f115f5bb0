"""Modify a bronze table. Each edit is a single commit that consumers read from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.skew import LookupTable
from tideline.plans.bronze.state import ROW_CHANGES, change_order, live_rows
from tideline.sources import scratch
from tideline.sources.change_feed import (
    ChangeFeed,
    filter_change_types,
    filter_version_range,
)

OFFSET_SAMPLE_SCHEMA = (
    "draw_no int, min_offset bigint, max_offset bigint, random_offsets bigint"
)


def sample_offsets(
    profiles: DataFrame, num_samples: int = 10, seed: int | None = None
) -> DataFrame:
    """Sample random offsets from the source offset range [min, max) of `profiles`.

    Materialize the result before use so that every step of a delete sees the same sample. Decimals
    keep the arithmetic exact for offsets of any size.
    """
    offset = F.col("source.record_offset")
    bounds = profiles.agg(
        F.min(offset).alias("min_offset"), F.max(offset).alias("max_offset")
    )
    span = F.col("max_offset").cast("decimal(20)") - F.col("min_offset")
    random_offset = F.col("min_offset") + F.floor(
        span * F.rand(seed).cast("decimal(16, 16)")
    )
    return bounds.withColumn(
        "draw_no", F.expr(f"explode(sequence(0, {num_samples - 1}))")
    ).select(
        "draw_no",
        "min_offset",
        "max_offset",
        random_offset.cast("bigint").alias("random_offsets"),
    )


class SampledOffsets:
    """The distinct offsets in a sample's `random_offsets` column, read once.

    A small set becomes an IN filter, which lets Parquet statistics skip most of the feed. A large
    set is semi-joined to the feed. In both cases only matching rows are aggregated.
    """

    def __init__(self, sample_df: DataFrame, max_listed: int = 1000):
        offsets = (
            sample_df.select(F.col("random_offsets").alias("record_offset"))
            .dropna()
            .distinct()
        )
        self._listed = [str(offset) for (offset,) in offsets.take(max_listed + 1)]
        exceeds_limit = len(self._listed) > max_listed
        self._lookup = (
            LookupTable(offsets, ["record_offset"]) if exceeds_limit else None
        )

    def live_rows(self, feed: DataFrame) -> DataFrame:
        """Return the live rows that match a sampled offset in any topic partition."""
        if self._lookup:
            return live_rows(self._lookup.join_to(feed, "left_semi"))
        return live_rows(
            feed.where(f"record_offset IN ({', '.join(self._listed) or 'NULL'})")
        )


def delete_offsets(bronze: ChangeFeed, sample_df: DataFrame) -> int | None:
    """Delete the live rows at the sampled offsets and verify that none remain.

    Returns the commit version, or None if no rows matched (e.g. on a rerun).
    """
    with scratch.scope(bronze.spark):
        offsets = SampledOffsets(sample_df)

        def build_deletes(feed: DataFrame) -> DataFrame:
            return offsets.live_rows(feed).withColumn(
                "_change_type", F.lit(schemas.DELETE)
            )

        version = bronze.edit("delete", build_deletes)
        if version is not None:
            if remaining_count := offsets.live_rows(
                bronze.read(last_version=version)
            ).count():
                raise RuntimeError(
                    f"{remaining_count} rows at deleted offsets are live in version {version}"
                )
    return version


def restore_version(bronze: ChangeFeed, version: int) -> int | None:
    """Restore the bronze table to `version` with one commit of net changes, preserving history.

    Returns the new commit version, or None if the table already matches `version`.
    """

    def build_changes(feed: DataFrame) -> DataFrame:
        changed_keys = (
            filter_version_range(feed, version + 1)
            .select(*schemas.BRONZE_KEY)
            .distinct()
        )
        filtered_feed = LookupTable(changed_keys, schemas.BRONZE_KEY).join_to(
            feed, "left_semi"
        )
        return compute_restore_changes(filtered_feed, version)

    return bronze.edit("restore", build_changes)


def compute_restore_changes(feed: DataFrame, version: int) -> DataFrame:
    """Compute the changes that revert the table from its latest state in `feed` to `version`."""
    value_columns = [
        name for name in schemas.BRONZE.names if name not in schemas.BRONZE_KEY
    ]
    image = F.when(F.col("_change_type") != schemas.DELETE, F.struct(*value_columns))
    sort_key = change_order()
    states = (
        filter_change_types(feed, *ROW_CHANGES)
        .groupBy(*schemas.BRONZE_KEY)
        .agg(
            F.max_by(
                image, F.when(F.col("_commit_version") <= version, sort_key)
            ).alias("past"),
            F.max_by(image, sort_key).alias("present"),
        )
    )
    target, current = F.col("past"), F.col("present")

    def build_change(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias("_change_type"), row.alias("image"))

    update_pair = build_change(schemas.UPDATE_PREIMAGE, current), build_change(
        schemas.UPDATE_POSTIMAGE, target
    )
    changes = (
        F.when(
            target.isNotNull() & current.isNull(),
            F.array(build_change(schemas.INSERT, target)),
        )
        .when(
            target.isNull() & current.isNotNull(),
            F.array(build_change(schemas.DELETE, current)),
        )
        .when(
            ~target["value_str"].eqNullSafe(current["value_str"]), F.array(*update_pair)
        )
    )
    return states.select(*schemas.BRONZE_KEY, F.inline(changes)).select(
        *schemas.BRONZE_KEY, "image.*", "_change_type"
    )
