"""Monitoring jobs for the topics, change feed and sink in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.skew import repartition_scan
from tideline.plans.monitoring import layers, offsets, sketches
from tideline.plans.monitoring.tables import HourlyThroughput, LandingTimes
from tideline.sources.datasets import BRONZE_CHANGES, SINK_RECORDS, TOPIC_RECORDS
from tideline.sources.scratch import new_scratch_path
from tideline.sources.topics import PROFILES_TOPIC, filter_topic
from tideline.streaming.bursts import BurstTable
from tideline.streaming.flows import run_flow


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that never reached bronze; ingestion skips them silently."""
    return offsets.find_gaps(BRONZE_CHANGES.read(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze's consumer lag for each partition of the profile topic."""
    records = filter_topic(TOPIC_RECORDS.read(spark, data_dir), PROFILES_TOPIC)
    return offsets.measure_lag(records, BRONZE_CHANGES.read(spark, data_dir))


def topic_time_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order event times are per partition, to help choose a watermark."""
    return offsets.measure_out_of_order(TOPIC_RECORDS.read(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates written at new offsets by producer retries, each with its original."""
    return offsets.find_retry_duplicates(TOPIC_RECORDS.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile records per day by their presence in the topic, bronze and the sink."""
    records = filter_topic(TOPIC_RECORDS.read(spark, data_dir), PROFILES_TOPIC)
    feed = BRONZE_CHANGES.read(spark, data_dir)
    sink_rows = SINK_RECORDS.read(spark, data_dir)
    return layers.reconcile(records, feed, sink_rows)


def full_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that a full refresh would lose, add, revert or restore."""
    feed = BRONZE_CHANGES.read(spark, data_dir)
    sink_rows = SINK_RECORDS.read(spark, data_dir)
    return layers.compute_refresh_impact(feed, sink_rows)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users who changed their profile, per day and trailing week."""
    return sketches.estimate_distinct_users(
        repartition_scan(BRONZE_CHANGES.read(spark, data_dir))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from event time to ingestion."""
    return sketches.estimate_latency_percentiles(BRONZE_CHANGES.read(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 1% of their topic's keyed records."""
    return sketches.find_hot_keys(TOPIC_RECORDS.read(spark, data_dir))


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all topics into an hourly throughput table, including late-arriving records."""
    root = root or new_scratch_path(spark, "throughput")
    throughput = HourlyThroughput(spark, f"{root}/throughput")
    run_flow(
        TOPIC_RECORDS.stream(spark, data_dir),
        f"{root}/flows/throughput",
        throughput.target,
    )
    return throughput.read()


def stream_update_bursts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Stream the profile topic into a table of message bursts, sessionized by key."""
    root = root or new_scratch_path(spark, "bursts")
    bursts = BurstTable(spark, f"{root}/bursts", gap)
    records = filter_topic(TOPIC_RECORDS.stream(spark, data_dir), PROFILES_TOPIC)
    run_flow(records, f"{root}/flows/bursts", bursts.target)
    return bursts.read()


def stream_landing_check(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    deadline: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Join the topic and change feed streams to check which records landed within `deadline`."""
    root = root or new_scratch_path(spark, "landings")
    landings = LandingTimes(spark, f"{root}/landings")
    records = filter_topic(TOPIC_RECORDS.stream(spark, data_dir), PROFILES_TOPIC)
    landings.follow(
        records, BRONZE_CHANGES.stream(spark, data_dir), f"{root}/flows/landings"
    )
    return landings.judged(deadline)
