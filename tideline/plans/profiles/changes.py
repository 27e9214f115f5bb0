"""Parse JSON payloads into the typed profile changes shared by all profile tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.functions.json import JsonDocuments
from tideline.functions.times import parse_date, parse_iso_time
from tideline.operators.cdc import CdcConfig
from tideline.plans.bronze.state import ROW_CHANGES

# Expectations that route a change to the current profiles or to quarantine.
# A change with a null language satisfies neither.
IS_ENGLISH = "preferences.language = 'en'"
IS_NOT_ENGLISH = "preferences.language <> 'en'"

# Payload parse errors, in order of precedence.
NULL_VALUE = "null_value"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
NO_USER_ID = "no_user_id"
BAD_CAST = "bad_cast"

# Input schema of the profile tables: the profile plus the metadata of its change feed row.
_METADATA_FIELDS = [schemas.BRONZE["record_id"], *schemas.SOURCE, *schemas.COMMIT]
PROFILE_CHANGE = StructType([*schemas.PROFILE, *_METADATA_FIELDS])

# Sequence by event time first, so a late message or a delete of an old one can't override newer data.
HISTORY_CDC_CONFIG = CdcConfig(
    keys=["user_id"],
    sequence_by=["record_ts", "_commit_timestamp"],
    tie_break=[
        f"_change_type = '{schemas.UPDATE_POSTIMAGE}' AS updates",
        *schemas.BRONZE_KEY,
        "_commit_version",
    ],
    delete_when=f"_change_type = '{schemas.DELETE}'",
    except_columns=[column.name for column in _METADATA_FIELDS],
)

# A backfill can load the same record under two ids, leaving `record_id` as the only tie-breaker.
PROFILE_CDC_CONFIG = replace(
    HISTORY_CDC_CONFIG,
    tie_break=[*HISTORY_CDC_CONFIG.tie_break, "record_id"],
    truncate_when=f"_change_type = '{schemas.TRUNCATE}'",
)


def parse_changes(feed: DataFrame) -> DataFrame:
    """Parse `value_str` into typed profile columns. Invalid payloads never fail the job.

    `parsed` indicates whether the payload is a JSON object, and `fault` holds its first parse
    error. Missing or unparseable fields are null.
    """
    documents = JsonDocuments(feed, "value_str")
    casts = {
        # Require a JSON string, or a number such as 20250301 would be parsed as a date.
        "last_login": F.when(
            documents.is_string("last_login"), parse_iso_time("last_login")
        ),
        "registration_date": parse_date("registration_date"),
    }
    df = (
        documents.with_texts(schemas.PAYLOAD, "sent")
        .select("*", "sent.*")
        .withColumns(casts)
    )
    has_invalid_time = " OR ".join(
        f"{name} IS NULL AND sent.{name} IS NOT NULL" for name in casts
    )
    has_invalid_preferences = F.expr("preferences IS NULL") & documents.has_value(
        "preferences"
    )
    parse_error = (
        F.when(F.expr("value_str IS NULL"), NULL_VALUE)
        .when(~documents.is_well_formed(), MALFORMED)
        .when(F.expr("sent IS NULL"), NOT_OBJECT)
        .when(F.expr("user_id IS NULL"), NO_USER_ID)
        .when(F.expr(has_invalid_time) | has_invalid_preferences, BAD_CAST)
    )
    validated = df.withColumns(
        {"parsed": F.expr("sent IS NOT NULL"), "fault": parse_error}
    )
    return validated.select(*feed.columns, "parsed", *schemas.PAYLOAD.names, "fault")


def fail_on_parse_error(parsed: DataFrame) -> DataFrame:
    """Add a check to `parsed` that raises on the first change with malformed JSON or a bad cast."""
    is_change = F.col("_change_type").isin(*ROW_CHANGES)
    has_parse_error = is_change & F.col("fault").isin(MALFORMED, BAD_CAST)
    template = "%s payload in partition %d at offset %d"
    message = F.format_string(template, "fault", *schemas.RECORD_KEY)
    return parsed.where(F.when(has_parse_error, F.raise_error(message)).otherwise(True))


def with_payload_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Extract only the given string fields from the payload; cheaper than `parse_changes`."""
    schema = StructType([schemas.PAYLOAD[name] for name in field_names])
    parsed = JsonDocuments(df, "value_str").with_texts(schema, "sent")
    return parsed.select(*df.columns, "sent.*")


def is_profile_change() -> Column:
    """Return whether a parsed row upserts or deletes a user's profile."""
    return F.col("_change_type").isin(*ROW_CHANGES) & F.col("user_id").isNotNull()


def with_source(parsed: DataFrame) -> DataFrame:
    """Add the `source` lineage struct, which links a profile to its source record."""
    return parsed.withColumn("source", F.struct(*schemas.SOURCE.names))


def history_changes(parsed: DataFrame) -> DataFrame:
    """Select the input of the history table: profile changes in any language."""
    return with_source(parsed.where(is_profile_change())).select(*PROFILE_CHANGE.names)


def current_changes(parsed: DataFrame) -> DataFrame:
    """Select the input of the current profiles table: English changes and truncates."""
    is_included = (is_profile_change() & F.expr(IS_ENGLISH)) | F.expr(
        PROFILE_CDC_CONFIG.truncate_when
    )
    return with_source(parsed.where(is_included)).select(*PROFILE_CHANGE.names)


def flat_profile_columns() -> list[str]:
    """Return the payload columns for `select`, with `preferences` flattened."""
    return [
        "preferences.*" if name == "preferences" else name
        for name in schemas.PAYLOAD.names
    ]
