"""Monitoring tables updated incrementally by streaming queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.functions.times import to_micros, utc_hour
from tideline.operators.grouping import union_by_name
from tideline.sources.change_feed import filter_change_types
from tideline.streaming.flows import Target, run_flow
from tideline.streaming.totals import RunningTotals


class HourlyThroughput(RunningTotals):
    """Deliveries, tombstones and bytes per topic, partition and UTC hour of event time."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "topic string, topic_partition int, hour_start timestamp,"
            " deliveries bigint, tombstones bigint, value_bytes bigint, max_value_bytes bigint"
        )
        sums = dict.fromkeys(["deliveries", "tombstones", "value_bytes"], F.sum)
        super().__init__(
            spark, path, schema, {**sums, "max_value_bytes": F.max}, "hour_start"
        )
        self.target = Target(self.add, _to_throughput_metrics)


def _to_throughput_metrics(records: DataFrame) -> DataFrame:
    value_bytes = F.coalesce(F.octet_length("record_value"), F.lit(0)).cast("bigint")
    return records.select(
        "topic",
        "topic_partition",
        utc_hour("record_ts").alias("hour_start"),
        F.lit(1).alias("deliveries"),
        F.col("record_value").isNull().cast("int").alias("tombstones"),
        value_bytes.alias("value_bytes"),
        value_bytes.alias("max_value_bytes"),
    )


class LandingTimes(RunningTotals):
    """The event time and first bronze commit time of each record in a topic.

    This implements a stream-stream outer join. Spark's built-in join requires watermarks, which
    would drop late records; here an unmatched row from either side is retained indefinitely.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "topic_partition int, record_offset bigint, record_ts timestamp, landed_at timestamp"
        aggregations = {"record_ts": F.min, "landed_at": F.min}
        super().__init__(spark, path, schema, aggregations, order_by="record_offset")

    def follow(self, records: DataFrame, feed: DataFrame, checkpoint_path: str) -> None:
        """Process new rows from the topic stream and the bronze change feed stream."""
        sent = records.select(*schemas.RECORD_KEY, "record_ts")
        landed = filter_change_types(feed, schemas.INSERT).select(
            *schemas.RECORD_KEY, F.col("_commit_timestamp").alias("landed_at")
        )
        run_flow(union_by_name(sent, landed), checkpoint_path, Target(self.add))

    def judged(self, deadline: timedelta) -> DataFrame:
        """Return the topic's records with a `status` of 'on_time', 'late' or 'pending'."""
        delay = F.unix_micros("landed_at") - F.unix_micros("record_ts")
        status = (
            F.when(F.col("landed_at").isNull(), "pending")
            .when(delay <= to_micros(deadline), "on_time")
            .otherwise("late")
        )
        return self.read().where("record_ts IS NOT NULL").withColumn("status", status)
