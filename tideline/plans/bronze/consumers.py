"""Bootstrap a new consumer from a bronze table with existing history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.plans.bronze.state import get_latest_changes
from tideline.sources.change_feed import ChangeFeed, filter_version_range
from tideline.streaming.flows import Target, run_flow

DELIVERY_SCHEMA = StructType([*schemas.CHANGE_FEED]).add("is_snapshot", "boolean")


def stream_from_snapshot(
    bronze: ChangeFeed,
    version: int,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Write the table snapshot at `version` as inserts, then stream all later changes.

    The consumer skips changes that were superseded by the time of the snapshot. `write_batch` is a
    `Target` write callback. The snapshot uses a fixed write ID, so a restart doesn't duplicate it.
    """
    live_df = get_latest_changes(bronze.read(last_version=version)).where("is_live")
    snapshot = live_df.withColumns(
        {
            "_change_type": F.lit(schemas.INSERT),
            "_commit_version": F.lit(version).cast("bigint"),
            "is_snapshot": F.lit(True),
        }
    )
    write_batch(snapshot.select(*DELIVERY_SCHEMA.names), f"snapshot-{version}")
    change_stream = filter_version_range(bronze.stream(), version + 1)
    run_flow(
        change_stream.withColumn("is_snapshot", F.lit(False)),
        checkpoint_dir,
        Target(write_batch),
    )
