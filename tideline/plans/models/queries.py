"""Model training and scoring jobs that use a time-based train/test split of a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tideline.plans.models.upgrades import score_upgrades
from tideline.plans.models.volume import forecast_week
from tideline.sources.datasets import STORED_HISTORY, TOPIC_RECORDS

FORECAST_START = datetime(2025, 3, 29, tzinfo=timezone.utc)
TRAINING_END = datetime(2025, 2, 1, tzinfo=timezone.utc)


def topic_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each topic's hourly volume for a week, to size the scheduled runs."""
    return forecast_week(TOPIC_RECORDS.read(spark, data_dir), cutoff)


def subscription_upgrade_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that each Free or Basic version is followed by an upgrade."""
    return score_upgrades(STORED_HISTORY.read(spark, data_dir), cutoff)
