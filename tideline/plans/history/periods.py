"""Convert validity periods between four stored columns and two sortable sequence structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.timeline import Timeline
from tideline.plans.profiles.changes import HISTORY_CDC_CONFIG
from tideline.schemas import VERSION_END, VERSION_START


def start_at() -> Column:
    """Return the sequence value of the change that opened a stored version."""
    return _sequence(VERSION_START)


def end_at() -> Column:
    """Return the sequence value of the change that closed a stored version, or null if open."""
    return F.when(F.col("end_ts").isNotNull(), _sequence(VERSION_END))


def with_validity_period(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Set the four validity period columns from the `start` and `end` sequence structs."""
    return df.withColumns(
        {
            name: sequence[field]
            for sequence, col_names in ((start, VERSION_START), (end, VERSION_END))
            for name, field in zip(col_names, HISTORY_CDC_CONFIG.sequence_by)
        }
    )


def user_timeline(history: DataFrame) -> Timeline:
    """Return a timeline of history rows, keyed by user and ordered by version start."""
    return Timeline.of(history, ["user_id"], VERSION_START)


def _sequence(col_names: Sequence[str]) -> Column:
    return F.struct(
        *[
            F.col(c).alias(field)
            for c, field in zip(col_names, HISTORY_CDC_CONFIG.sequence_by)
        ]
    )
