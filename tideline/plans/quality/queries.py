"""Data quality jobs over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.expectations import Expectations
from tideline.operators.grouping import union_by_name
from tideline.operators.skew import repartition_scan
from tideline.plans.profiles.changes import IS_ENGLISH
from tideline.plans.profiles.tables import apply_feed
from tideline.plans.quality.payloads import infer_payload_fields
from tideline.plans.quality.tables import (
    ValidatedMessages,
    ExpectationLog,
    ExpectationSplit,
    RejectedChanges,
)
from tideline.sources.datasets import BRONZE_CHANGES, STORED_HISTORY, TOPIC_RECORDS
from tideline.sources.scratch import new_scratch_path
from tideline.sources.topics import PROFILES_TOPIC, filter_topic

PROFILE_EXPECTATIONS = {
    "known_channel": "preferences.notifications IN ('email', 'sms', 'push')",
    "known_level": "subscription_level IN ('Free', 'Basic', 'Premium')",
    "valid_language": IS_ENGLISH,
}


def payload_contract_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split profile messages into valid and invalid tables, and report every schema violation."""
    messages = ValidatedMessages(spark, root or new_scratch_path(spark, "messages"))
    messages.refresh(filter_topic(TOPIC_RECORDS.read(spark, data_dir), PROFILES_TOPIC))
    return union_by_name(messages.valid.read(), messages.invalid.read()).select(
        *schemas.RECORD_KEY,
        F.col("reasons").isNull().alias("valid"),
        F.coalesce("reasons", F.lit("")).alias("reasons"),
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream changes with invalid payloads into a rejects table, or fail on them if `strict`."""
    root = root or new_scratch_path(spark, "quality")
    rejects = RejectedChanges(spark, f"{root}/rejects")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    apply_feed(feed, f"{root}/flows/rejects", rejects.target, strict=strict)
    return rejects.read()


def expectation_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the change feed into per-commit metrics for the two language expectations."""
    root = root or new_scratch_path(spark, "quality")
    metrics = ExpectationLog(spark, f"{root}/expectation_metrics")
    feed = BRONZE_CHANGES.stream(spark, data_dir)
    apply_feed(feed, f"{root}/flows/expectation_metrics", metrics.target)
    return metrics.read()


def expectation_split(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: Expectations = PROFILE_EXPECTATIONS,
) -> DataFrame:
    """Split the stored history into valid and quarantined rows, reporting status and failed rules."""
    split = ExpectationSplit(
        spark, root or new_scratch_path(spark, "split"), schemas.HISTORY, rules
    )
    split.refresh(STORED_HISTORY.read(spark, data_dir))
    return union_by_name(split.kept.read(), split.quarantined.read()).select(
        *schemas.VERSION_KEY,
        F.col("failed").isNull().alias("kept"),
        F.coalesce("failed", F.lit("")).alias("failed"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types, whether they are declared, and when they appeared."""
    return infer_payload_fields(repartition_scan(BRONZE_CHANGES.read(spark, data_dir)))
