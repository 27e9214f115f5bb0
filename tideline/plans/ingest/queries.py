"""Ingestion jobs that replay `topic_records` from a data directory in place of a broker."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.operators.cdc import CdcConfig
from tideline.operators.grouping import union_by_name
from tideline.operators.skew import repartition_scan
from tideline.plans.ingest.archive import audit_record_ids, purge_sink, repair_gaps
from tideline.plans.ingest.compacted import LATEST_VALUE_CDC_CONFIG, LatestValues
from tideline.plans.ingest.landing import (
    TopicIngest,
    ingest_topics,
    table_name,
    with_text,
)
from tideline.sources import files
from tideline.sources.datasets import BRONZE_CHANGES, SINK_RECORDS, TOPIC_RECORDS
from tideline.sources.scratch import new_scratch_path
from tideline.sources.tables import ParquetTable
from tideline.sources.topics import (
    EARLIEST,
    LATEST,
    PROFILES_TOPIC,
    Broker,
    Replay,
    StartPosition,
)
from tideline.streaming.flows import Target, run_flow

# A replay starting from 'latest' would read no records, so it starts at this timestamp instead.
REPLAY_START = datetime(2025, 3, 30, tzinfo=timezone.utc)

TOPICS = (
    PROFILES_TOPIC,
    "hello-world",
    "__broker.connect.status",
    "__broker.connect.logs",
)


def topic_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    topic: str = PROFILES_TOPIC,
    start: StartPosition = REPLAY_START,
) -> DataFrame:
    """Ingest a topic into bronze, adding a record ID, decoded value and ingest time to each row.

    Nothing is parsed or dropped, so downstream steps can always be rerun from bronze.
    """
    ingest = _open_ingest(spark, root, topic)
    ingest.land(_open_replay_source(data_dir), start)
    return ingest.bronze.read().select(*schemas.BRONZE.names)


def sample_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    topic: str = "hello-world",
) -> DataFrame:
    """Copy an entire topic, with decoded values, into a table named after it for exploration."""
    root = root or new_scratch_path(spark, "sample_topic")
    schema = StructType([*schemas.RECORD, schemas.VALUE_TEXT])
    table = ParquetTable(spark, f"{root}/{table_name(topic)}", schema)
    checkpoint_dir = f"{root}/flows/{table_name(topic)}"
    records = _open_replay_source(data_dir).stream(
        spark, topic, EARLIEST, checkpoint_dir
    )
    run_flow(records, checkpoint_dir, Target(table.append, with_text))
    return table.read()


def multi_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sink_root: str | None = None,
    topics: Sequence[str] = TOPICS,
    start: StartPosition = REPLAY_START,
) -> DataFrame:
    """Ingest each topic into its own bronze table and sink, and report the table sizes."""
    root = root or new_scratch_path(spark, "topics")
    sink_root = sink_root or f"{root}/sinks"
    ingests = ingest_topics(
        spark, _open_replay_source(data_dir), topics, root, sink_root, start
    )
    return union_by_name(*map(_summarize_table_sizes, ingests))


def secured_broker_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    broker: Broker | None = None,
    start: StartPosition | None = None,
) -> DataFrame:
    """Ingest the profile topic from a secured broker and report each partition's offsets.

    The first run in a `root` begins at `start` (default: latest); later runs resume from the
    checkpoint. Expired offsets are skipped and counted. Without a `broker`, the recorded topic
    is replayed through the same flow (default: earliest) and `source` is set to 'replay'.
    """
    if start is None:
        start = LATEST if broker else EARLIEST
    ingest = _open_ingest(spark, root)
    ingest.land(broker or _open_replay_source(data_dir), start)
    first_offset = F.min("record_offset")
    last_offset = F.max("record_offset")
    return (
        ingest.bronze.read()
        .groupBy("topic", "topic_partition")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            F.count("*").alias("landed_rows"),
            (last_offset - first_offset + 1 - F.count_distinct("record_offset")).alias(
                "skipped_offsets"
            ),
        )
        .withColumn("source", F.lit("broker" if broker else "replay"))
    )


def keyed_topic_latest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: CdcConfig = LATEST_VALUE_CDC_CONFIG,
) -> DataFrame:
    """Stream all topics into a latest-value-per-key table, applying tombstones as deletes."""
    root = root or new_scratch_path(spark, "latest_values")
    latest = LatestValues(spark, f"{root}/latest_values", rules)
    run_flow(
        TOPIC_RECORDS.stream(spark, data_dir),
        f"{root}/flows/latest_values",
        latest.target,
    )
    return latest.values.read()


def sink_history_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive all retained topic records, and count total and newly added rows per record ID.

    Bronze starts at the latest offsets, so this load preserves older records before they expire.
    """
    ingest = _open_ingest(spark, root, existing_sink=SINK_RECORDS.path(data_dir))
    ingest.load_history(_open_replay_source(data_dir))
    new_records = ingest.sink.read_paths([write.path for write in ingest.sink.writes()])
    return (
        union_by_name(
            SINK_RECORDS.read(spark, data_dir),
            new_records.withColumn("is_new", F.lit(True)),
        )
        .groupBy("record_id")
        .agg(F.count("*").alias("copies"), F.count("is_new").alias("added"))
    )


def sink_incremental_copy(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy insert-only bronze commits to a sink; updates and deletes are not propagated."""
    ingest = _open_ingest(spark, root, existing_feed=BRONZE_CHANGES.path(data_dir))
    ingest.copy_to_sink()
    return ingest.sink.read()


def bronze_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill an empty bronze table with the earliest row per ID from the sink, if it exists."""
    sink_path = SINK_RECORDS.path(data_dir)
    ingest = _open_ingest(
        spark, root, existing_sink=sink_path if files.exists(spark, sink_path) else None
    )
    ingest.backfill()
    return ingest.bronze.read().select(*schemas.BRONZE.names)


def bronze_gap_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill offset gaps in bronze from the sink and return the recovered rows."""
    bronze = _open_ingest(
        spark, root, existing_feed=BRONZE_CHANGES.path(data_dir)
    ).bronze
    recovered = bronze.read_commit(
        repair_gaps(bronze, SINK_RECORDS.read(spark, data_dir))
    )
    return recovered.select(
        *schemas.BRONZE.names, F.col("_commit_version").alias("commit_version")
    )


def stream_dedup_backfill_live(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load bronze from the sink, then the topic, with deduplication; report each row's origin."""
    ingest = _open_ingest(
        spark, root, existing_sink=SINK_RECORDS.path(data_dir), land_once=True
    )
    backfill_version = ingest.backfill()
    ingest.land(_open_replay_source(data_dir), EARLIEST)
    origin = F.when(F.col("_commit_version") == backfill_version, "sink").otherwise(
        "topic"
    )
    return ingest.bronze.read().select(
        "topic", *schemas.RECORD_KEY, origin.alias("origin"), "record_id", "record_ts"
    )


def sink_purge_deleted(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Purge duplicates and deleted records from the sink; return the rest with pre-purge counts.

    This prevents a later full refresh from restoring the deleted records.
    """
    sink = _open_ingest(spark, root, existing_sink=SINK_RECORDS.path(data_dir)).sink
    record_counts = (
        sink.read().groupBy(*schemas.RECORD_KEY).agg(F.count("*").alias("copies"))
    )
    purge_sink(sink, BRONZE_CHANGES.read(spark, data_dir))
    retained_records = sink.read().select(
        *schemas.RECORD_KEY, "record_id", "record_ts", "ingest_time"
    )
    return retained_records.join(record_counts, list(schemas.RECORD_KEY))


def record_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sink's record IDs to find mismatches that would break deduplication."""
    return audit_record_ids(repartition_scan(SINK_RECORDS.read(spark, data_dir)))


def _open_replay_source(data_dir: str) -> Replay:
    return Replay(TOPIC_RECORDS.path(data_dir))


def _open_ingest(
    spark: SparkSession, root: str | None, topic: str = PROFILES_TOPIC, **options
) -> TopicIngest:
    root = root or new_scratch_path(spark, "ingest")
    return TopicIngest(spark, topic, root, f"{root}/sinks", **options)


def _summarize_table_sizes(ingest: TopicIngest) -> DataFrame:
    bronze = ingest.bronze.read().selectExpr(
        "coalesce(octet_length(record_value), 0) AS bytes"
    )
    return union_by_name(bronze, ingest.sink.read().select(*schemas.RECORD_KEY)).agg(
        F.lit(ingest.topic).alias("topic"),
        F.lit(ingest.bronze_name).alias("bronze_table"),
        F.lit(ingest.sink_name).alias("sink_table"),
        F.count("bytes").alias("bronze_rows"),
        F.count("record_offset").alias("sink_rows"),
        F.count_distinct(*schemas.RECORD_KEY).alias("sink_record_count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bronze_bytes"),
    )
