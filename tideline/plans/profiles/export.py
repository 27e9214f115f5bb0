"""Export profiles as keyed JSON messages to seed a topic for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.concurrency import run_concurrently
from tideline.functions.times import utc_text
from tideline.plans.quality.payloads import DECLARED_FORMATS, DECLARED_TYPES
from tideline.sources.tables import MaterializedView

# The columns expected by Spark's Kafka sink.
MESSAGE_SCHEMA = "key binary, value binary, topic string"


class TopicExport:
    """Writes valid profiles to `messages` and those violating the topic schema to `held_back`."""

    def __init__(self, spark: SparkSession, path: str, topic: str):
        rejected_schema = StructType([*schemas.PROFILE]).add("reasons", "string")
        self.topic = topic
        self.messages = MaterializedView(spark, f"{path}/messages", MESSAGE_SCHEMA)
        self.held_back = MaterializedView(spark, f"{path}/held_back", rejected_schema)

    def refresh(self, profiles: DataFrame) -> None:
        """Write each profile to exactly one of the two tables, without a shuffle."""
        validated = with_violation_reasons(profiles)
        writes = [
            lambda: self.messages.refresh(
                to_messages(validated.where("reasons = ''"), self.topic)
            ),
            lambda: self.held_back.refresh(validated.where("reasons <> ''")),
        ]
        run_concurrently(profiles.sparkSession, writes)


def with_violation_reasons(profiles: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of message schema violations, or '' if valid."""
    required = [
        path for path, json_type in DECLARED_TYPES.items() if json_type == "string"
    ]
    missing_errors = [
        F.when(F.col(path).isNull(), f"missing:{path}") for path in required
    ]
    format_error = F.when(~DECLARED_FORMATS["email"]("email"), "format:email")
    reasons = F.array_join(F.sort_array(F.array(format_error, *missing_errors)), ",")
    return profiles.withColumn("reasons", reasons)


def to_messages(profiles: DataFrame, topic: str) -> DataFrame:
    """Serialize each profile to a message that round-trips exactly in any time zone."""
    login_iso = F.concat(F.translate(utc_text("last_login"), " ", "T"), F.lit("Z"))
    casts = {
        "last_login": login_iso,
        "registration_date": F.col("registration_date").cast("string"),
    }
    return profiles.withColumns(casts).select(
        F.col("user_id").cast("binary").alias("key"),
        F.to_json(F.struct(*schemas.PAYLOAD.names)).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
