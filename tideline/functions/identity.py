"""Deterministic content hashes that identify a record across reads and sessions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tideline import schemas
from tideline.functions.times import utc_text

# Persisted IDs depend on this separator; changing it would give every record a different ID.
SEPARATOR = "||"


def hash_columns(schema: StructType) -> Column:
    """Return the hex SHA-256 of the columns in `schema`, in order, skipping nulls.

    Binary values are hashed as is. Timestamps use UTC, so the session time zone has no effect.
    """
    string_cols = [
        (
            utc_text(field.name)
            if field.dataType == TimestampType()
            else F.col(field.name).cast("string")
        )
        for field in schema
    ]
    return F.sha2(F.concat_ws(SEPARATOR, *string_cols), 256)


def record_id() -> Column:
    """Return the record ID, a hash of all fields delivered by the broker."""
    return hash_columns(schemas.RECORD)
