"""Schema validation and schema drift detection for profile messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.columns import evaluate_once
from tideline.functions.json import JsonDocuments, json_type
from tideline.functions.times import is_rfc3339, parse_date
from tideline.sources.change_feed import filter_change_types

# Message schema: all listed fields are required, and additional fields are allowed.
DECLARED_TYPES = {
    "user_id": "string",
    "email": "string",
    "first_name": "string",
    "last_name": "string",
    "last_login": "string",
    "registration_date": "string",
    "preferences": "object",
    "preferences.language": "string",
    "preferences.notifications": "string",
    "subscription_level": "string",
}
DECLARED_FORMATS = {
    "email": lambda col_name: F.col(col_name).rlike(r"^[^@\s]+@[^@\s]+\z"),
    "last_login": is_rfc3339,
    "registration_date": lambda col_name: parse_date(col_name).isNotNull(),
}


def validate_messages(records: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the schema violations in `record_value`, or '' if it is valid."""
    text = F.try_validate_utf8(F.col("record_value").cast("string"))
    messages = JsonDocuments(records.withColumn("_text", text), "_text")
    parsed = messages.rows.withColumn(
        "_sent", evaluate_once(messages.strings(schemas.PAYLOAD))
    )
    violations = F.array(*[_field_violation(messages, path) for path in DECLARED_TYPES])
    reasons = F.when(F.col("_sent").isNull(), "not_object").otherwise(
        F.array_join(F.sort_array(violations), ",")
    )
    return parsed.select("*", "_sent.*").select(
        *records.columns, reasons.alias("reasons")
    )


def _field_violation(messages: JsonDocuments, path: str) -> Column:
    """Return a field's violation, if any. Column `path` must hold its value when the type matches."""
    has_invalid_format = (
        ~DECLARED_FORMATS[path](path) if path in DECLARED_FORMATS else F.lit(False)
    )
    return (
        F.when(F.col(path).isNotNull(), F.when(has_invalid_format, f"format:{path}"))
        .when(messages.has(path), f"type:{path}")
        .when(messages.is_object(path.rpartition(".")[0]), f"missing:{path}")
    )


def infer_payload_fields(feed: DataFrame) -> DataFrame:
    """Return every field path and JSON type found in the top two levels of inserted payloads.

    There are far fewer distinct payload schemas than rows, so rows are counted by schema and
    fields are extracted from only one sample per schema.
    """
    payloads = JsonDocuments(filter_change_types(feed, schemas.INSERT), "value_str")
    schema_stats = (
        payloads.rows.where(payloads.is_object())
        .groupBy(F.schema_of_variant(payloads.get("", "variant")))
        .agg(
            F.any_value("value_str").alias("example"),
            F.count("*").alias("row_count"),
            F.min("_commit_version").alias("first_version"),
            F.max("_commit_version").alias("last_version"),
        )
    )
    declared_fields = F.lit(
        [f"{type_name} {path}" for path, type_name in DECLARED_TYPES.items()]
    )
    return (
        schema_stats.select("*", F.inline(_extract_fields(F.parse_json("example"))))
        .groupBy("path", "json_type")
        .agg(
            F.array_contains(
                declared_fields, F.concat_ws(" ", "json_type", "path")
            ).alias("declared"),
            F.sum("row_count").alias("row_count"),
            F.min("first_version").alias("first_version"),
            F.max("last_version").alias("last_version"),
        )
    )


def _extract_fields(document: Column) -> Column:
    def get_entries(value: Column) -> Column:
        return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))

    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), json_type(value).alias("json_type"))

    def flatten_entry(parent: Column) -> Column:
        parent_field = F.array(describe_field(parent["key"], parent["value"]))
        child_fields = F.transform(
            get_entries(parent["value"]),
            lambda child: describe_field(
                F.concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        return F.coalesce(F.concat(parent_field, child_fields), parent_field)

    return F.array_distinct(
        F.flatten(F.transform(get_entries(document), flatten_entry))
    )
