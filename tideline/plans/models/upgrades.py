"""Predict whether a profile's next change is a subscription upgrade."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.times import utc_date
from tideline.plans.history.periods import user_timeline
from tideline.schemas import VERSION_KEY
from tideline.sources.scratch import materialize

# Subscription levels in ascending order.
LEVELS = ["Free", "Basic", "Premium"]

FEATURES = ["segment", "channel", "account_age", "last_move"]

# Account age is bucketed by half-year; accounts aged three years or more share the last bucket.
_AGE_STEP_DAYS = 183
_MAX_AGE_BUCKET = 6
# A standard normal prior per coefficient (L2 regularization) limits overfitting to rare categories.
_PRIOR_PRECISION = 1.0


def build_upgrade_examples(history: DataFrame) -> DataFrame:
    """Return the versions eligible for an upgrade, with their features and `upgraded` label.

    Features use the current and previous versions. `decided_at` is the next version's start time.
    """
    versions = history.select(
        *VERSION_KEY,
        F.array_position(F.lit(LEVELS), F.col("subscription_level")).alias("level"),
        F.col("preferences.notifications").alias("channel"),
        F.datediff(utc_date("start_ts"), "registration_date").alias("age_days"),
    )
    with_adjacent_versions = (
        user_timeline(versions)
        .distinct()
        .with_next("after", "level", "start_ts")
        .with_previous("before", "level")
        .rows
    )
    age_bucket = F.floor(F.col("age_days") / _AGE_STEP_DAYS)
    capped_age = (
        F.when(age_bucket < 0, -1)
        .when(age_bucket > _MAX_AGE_BUCKET, _MAX_AGE_BUCKET)
        .otherwise(age_bucket)
    )
    return with_adjacent_versions.where(
        F.col("level").between(1, len(LEVELS) - 1) & (F.col("after.level") > 0)
    ).select(
        *VERSION_KEY,
        (F.col("after.level") > F.col("level")).alias("upgraded"),
        F.col("after.start_ts").alias("decided_at"),
        _to_category_label(F.col("level"), F.col("channel")).alias("segment"),
        _to_category_label(F.col("channel")).alias("channel"),
        _to_category_label(capped_age).alias("account_age"),
        _to_category_label(F.col("before.level"), F.col("level")).alias("last_move"),
    )


def score_upgrades(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on outcomes before `cutoff` and return the holdout set with a probability `score`."""
    examples = materialize(build_upgrade_examples(history))
    is_train = F.col("decided_at") < cutoff
    # All features are categorical, so train on count-weighted groups instead of individual rows.
    weighted_train = materialize(
        examples.where(is_train)
        .groupBy(*FEATURES, F.col("upgraded").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    train_count, upgrade_count = weighted_train.agg(
        F.sum("weight"), F.expr("sum(weight * label)")
    ).first()
    holdout = examples.where(~is_train)
    if not upgrade_count or upgrade_count == train_count:
        scored = holdout.withColumn("score", F.lit(1.0 if upgrade_count else 0.0))
    else:
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=2**12
        )
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / train_count,
            standardization=False,
            tol=1e-4,
        )
        predictions = classifier.fit(hasher.transform(weighted_train)).transform(
            hasher.transform(holdout)
        )
        scored = predictions.withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    return scored.select(*VERSION_KEY, "upgraded", "score")


def _to_category_label(*cols: Column) -> Column:
    """Combine columns into one categorical string, treating null as its own category."""
    return F.struct(*cols).cast("string")
