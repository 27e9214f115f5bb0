"""Forecast one week of hourly volume for each topic.

The forecast is a weekly total, distributed by day-of-week and hour-of-day seasonal factors. All
three are weighted averages over past weeks. A week's weight decays with age and with the deviation
of its total from the latest week's, which discounts weeks truncated by retention.
After the initial aggregation, every step processes at most one row per topic and hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.times import MICROS_PER_HOUR, get_period_index
from tideline.sources.scratch import materialize

DAYS, HOURS = 7, 24
WEEK_HOURS = DAYS * HOURS

# Weight decay per week of age, and the relative drift tolerated between weekly totals.
_DECAY = 0.8
_DRIFT = 0.1


def forecast_week(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the 168 hours from `cutoff` (an hour boundary) for each topic with earlier records.

    For evaluation, `forecast` is returned with the `actual` count and a `baseline`: the mean for
    the same hour of day over the last seven days.
    """
    cutoff_hour = get_period_index(F.lit(cutoff), MICROS_PER_HOUR)
    hour = (get_period_index("record_ts", MICROS_PER_HOUR) - cutoff_hour).alias("hour")
    deduped = records.select("topic", *schemas.RECORD_KEY, hour).distinct()
    hourly = materialize(
        deduped.groupBy("topic", "hour").agg(F.count("*").alias("records"))
    )

    week = _with_forecast(_compute_weekly_profile(hourly.where("hour < 0")))
    hour_of_day_window = Window.partitionBy("topic", F.pmod("slot", HOURS))
    return week.join(
        hourly.withColumnRenamed("hour", "slot"), ["topic", "slot"], "left"
    ).select(
        "topic",
        F.timestamp_micros((cutoff_hour + F.col("slot")) * MICROS_PER_HOUR).alias(
            "hour_start"
        ),
        F.zeroifnull("records").alias("actual"),
        F.avg("latest").over(hour_of_day_window).alias("baseline"),
        F.round("forecast", 6).alias("forecast"),
    )


def _compute_weekly_profile(history: DataFrame) -> DataFrame:
    """Compute the `latest` and weighted mean (`typical`) count per topic and hour of week (`slot`)."""
    latest_hours = F.explode(F.sequence(F.lit(-WEEK_HOURS), F.lit(-1))).alias("hour")
    zeros = (
        history.select("topic")
        .distinct()
        .select("topic", latest_hours, F.lit(0).alias("records"))
    )
    hourly = history.unionByName(zeros).withColumn(
        "weeks_ago", F.expr(f"(-1 - hour) DIV {WEEK_HOURS}")
    )
    return (
        hourly.join(_compute_week_weights(hourly), ["topic", "weeks_ago"])
        .groupBy("topic", F.pmod("hour", WEEK_HOURS).alias("slot"))
        .agg(
            F.expr("sum(records) FILTER (WHERE weeks_ago = 0)").alias("latest"),
            F.expr("sum(records * weight)").alias("typical"),
        )
    )


def _compute_week_weights(hourly: DataFrame) -> DataFrame:
    """Compute the weight of each past week, normalized to sum to 1 per topic."""
    total = F.col("total")
    topic_window = Window.partitionBy("topic")
    latest = F.min_by(total, "weeks_ago").over(topic_window)
    squared_z_score = (total - latest) ** 2 / (
        total + latest + 1 + (latest * _DRIFT) ** 2
    )
    return (
        hourly.groupBy("topic", "weeks_ago")
        .agg(F.sum("records").alias("total"))
        .withColumn("weight", F.pow(_DECAY, "weeks_ago") * F.exp(-squared_z_score / 2))
        .withColumn("weight", F.col("weight") / F.sum("weight").over(topic_window))
    )


def _with_forecast(weekly_profile: DataFrame) -> DataFrame:
    def sum_typical_by(*partition_cols: Column) -> Column:
        return F.sum("typical").over(Window.partitionBy("topic", *partition_cols))

    sums = {
        "in_week": sum_typical_by(),
        "on_day": sum_typical_by(F.expr(f"slot DIV {HOURS}")),
        "at_hour": sum_typical_by(F.pmod("slot", HOURS)),
    }
    forecast = (
        F.col("in_week")
        / WEEK_HOURS
        * _seasonal_factor("on_day", DAYS)
        * _seasonal_factor("at_hour", HOURS)
    )
    return weekly_profile.withColumns(sums).withColumn("forecast", forecast)


def _seasonal_factor(sum_col: str, num_groups: int) -> Column:
    """Return the volume of a day or hour relative to the mean.

    The factor is shrunk towards 1 to the extent that noise could explain the differences
    (James-Stein shrinkage).
    """
    mean = F.col("in_week") / num_groups
    deviation = F.zeroifnull(F.try_divide(F.col(sum_col) - mean, mean))
    chi_squared = (
        F.avg(deviation**2 * mean).over(Window.partitionBy("topic")) * num_groups
    )
    shrinkage_factor = F.greatest(
        1 - F.try_divide(F.lit(num_groups - 3), chi_squared), F.lit(0.0)
    )
    return 1 + shrinkage_factor * deviation
