"""User-level jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.skew import repartition_scan
from tideline.plans.privacy.erasure import Erasure
from tideline.plans.privacy.users import is_sampled, link_accounts, sample_feed
from tideline.plans.profiles.changes import with_payload_fields
from tideline.sources.datasets import (
    BRONZE_CHANGES,
    ERASURE_REQUESTS,
    SINK_RECORDS,
    STORED_HISTORY,
    STORED_PROFILES,
)
from tideline.sources.scratch import new_scratch_path
from tideline.sources.tables import MaterializedView


def user_erasure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy feed, sink, profiles and history without the requested users; count removed rows."""
    tables = {
        "feed": repartition_scan(BRONZE_CHANGES.read(spark, data_dir)),
        "sink": repartition_scan(SINK_RECORDS.read(spark, data_dir)),
        "profile": STORED_PROFILES.read(spark, data_dir),
        "history": STORED_HISTORY.read(spark, data_dir),
    }
    erasure = Erasure(spark, root or new_scratch_path(spark, "erasure"), tables)
    return erasure.run(ERASURE_REQUESTS.read(spark, data_dir))


def user_consistent_sample(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a development feed with all changes of sampled users, and summarize it per user."""
    root = root or new_scratch_path(spark, "sample")
    sample = MaterializedView(spark, f"{root}/sample_feed", schemas.CHANGE_FEED)
    sample.refresh(
        sample_feed(
            repartition_scan(BRONZE_CHANGES.read(spark, data_dir)), fraction, seed
        )
    )
    return (
        with_payload_fields(sample.read(), "user_id")
        .where(is_sampled(fraction, seed))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("_commit_version").alias("first_version"),
            F.max("_commit_version").alias("last_version"),
        )
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the user ids that ever shared an email address, directly or transitively."""
    return link_accounts(STORED_HISTORY.read(spark, data_dir))
