"""Table schemas, from raw topic records through to the profile history."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The values of `_change_type` in a change feed.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"
TRUNCATE = "truncate"


def _commented_field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


RECORD = StructType(
    [
        _commented_field("record_key", BinaryType(), "Message key"),
        _commented_field(
            "record_value", BinaryType(), "Message body; null is a tombstone"
        ),
        _commented_field("topic", StringType(), "Topic that carried the message"),
        _commented_field(
            "topic_partition", IntegerType(), "Partition within the topic"
        ),
        _commented_field("record_offset", LongType(), "Position within the partition"),
        _commented_field("record_ts", TimestampType(), "Message time"),
        _commented_field(
            "timestamp_type", IntegerType(), "Clock behind the time: 0 sender, 1 broker"
        ),
    ]
)

VALUE_TEXT = _commented_field("value_str", StringType(), "Message body as text")

BRONZE = StructType(
    [
        _commented_field(
            "record_id",
            StringType(),
            "SHA-256 of the record; the same on every delivery",
        ),
        *RECORD,
        VALUE_TEXT,
        _commented_field("ingest_time", TimestampType(), "When the record was landed"),
    ]
)

COMMIT = StructType(
    [
        _commented_field(
            "_change_type", StringType(), "What the commit did to the row"
        ),
        _commented_field("_commit_version", LongType(), "Number of the commit"),
        _commented_field("_commit_timestamp", TimestampType(), "Time of the commit"),
    ]
)

CHANGE_FEED = StructType([*BRONZE, *COMMIT])

# Leading underscores are reserved for a table's own change feed, so stored copies drop them.
PLAIN_COMMIT_NAMES = {name: name.lstrip("_") for name in COMMIT.names}

PREFERENCES = (
    StructType().add("language", StringType()).add("notifications", StringType())
)

SOURCE = (
    StructType()
    .add("topic", StringType())
    .add("topic_partition", IntegerType())
    .add("record_offset", LongType())
    .add("record_ts", TimestampType())
    .add("timestamp_type", IntegerType())
    .add("ingest_time", TimestampType())
)

PAYLOAD = StructType(
    [
        _commented_field("user_id", StringType(), "Key of the user"),
        _commented_field("email", StringType(), "Contact address, as sent"),
        _commented_field("first_name", StringType(), "Given name"),
        _commented_field("last_name", StringType(), "Family name"),
        _commented_field(
            "last_login", TimestampType(), "Most recent sign-in known to the sender"
        ),
        _commented_field(
            "registration_date", DateType(), "Day on which the account was opened"
        ),
        _commented_field(
            "preferences", PREFERENCES, "Chosen language and notification channel"
        ),
        _commented_field(
            "subscription_level", StringType(), "Plan: Free, Basic or Premium"
        ),
    ]
)

PROFILE = StructType(
    [*PAYLOAD, _commented_field("source", SOURCE, "The record that gave this row")]
)

HISTORY = StructType(
    [
        *PROFILE,
        _commented_field(
            "start_ts",
            TimestampType(),
            "Message time of the change that opened the version",
        ),
        _commented_field(
            "start_commit_ts", TimestampType(), "Commit time of the opening change"
        ),
        _commented_field(
            "end_ts",
            TimestampType(),
            "Message time of the closing change; null while open",
        ),
        _commented_field(
            "end_commit_ts", TimestampType(), "Commit time of the closing change"
        ),
    ]
)

OFFSET_DELETES = (
    StructType().add("round_id", LongType()).add("random_offsets", LongType())
)

ERASURE_REQUESTS = (
    StructType()
    .add("request_id", LongType())
    .add("user_id", StringType())
    .add("requested_at", TimestampType())
)

# Key columns that identify a record within its topic, a bronze row, and a history version.
RECORD_KEY = ("topic_partition", "record_offset")
BRONZE_KEY = (*RECORD_KEY, "ingest_time")
VERSION_START = ("start_ts", "start_commit_ts")
VERSION_END = ("end_ts", "end_commit_ts")
VERSION_KEY = ("user_id", *VERSION_START)


def rename_fields(schema: StructType, name_mapping: dict[str, str]) -> StructType:
    """Return `schema` with fields renamed per `name_mapping`, preserving types and comments."""
    return StructType(
        [
            StructField(
                name_mapping.get(f.name, f.name), f.dataType, metadata=f.metadata
            )
            for f in schema
        ]
    )
