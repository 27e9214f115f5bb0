"""Deduplicate micro-batches against all previously processed records, regardless of age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.skew import LookupTable


def deduplicate_batch(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str] = schemas.RECORD_KEY,
) -> DataFrame:
    """Deduplicate `batch_df` on `keys` and drop records that are already in `existing_df`.

    State is kept in a table because a watermark would evict it. Parquet statistics allow skipping
    files below the batch's offsets, and only rows in their partition's offset range are shuffled.
    """
    offset = F.col("record_offset")
    bounds = F.min(offset).alias("low"), F.max(offset).alias("high")
    offset_ranges = LookupTable(
        batch_df.groupBy("topic_partition").agg(*bounds), ["topic_partition"]
    )
    recent_keys = existing_df.where(
        offset >= offset_ranges.rows.agg(F.min("low")).first()[0]
    ).select(*keys)
    keys_in_range = (
        offset_ranges.join_to(recent_keys)
        .where("record_offset BETWEEN low AND high")
        .select(*keys)
    )
    return batch_df.dropDuplicates(list(keys)).join(
        keys_in_range.distinct(), list(keys), "left_anti"
    )
