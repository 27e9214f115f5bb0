"""Streaming sources for topics: read live from a Kafka-compatible broker or replay from Parquet."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.sources import files
from tideline.sources.datasets import read_stream_path
from tideline.sources.tables import ParquetTable

PROFILES_TOPIC = "profiles"
LOGINS_TOPIC = "logins"

EARLIEST = "earliest"
LATEST = "latest"
# The Kafka connector's sentinel value for "earliest" in per-partition starting offsets.
_EARLIEST_OFFSET = -2

# Partitions with more new records than this (e.g. due to a hot key) are split across tasks.
RECORDS_PER_TASK = 500_000

# Where a new flow starts in each partition: the earliest or latest offset, the first record at or
# after a timestamp, or after the highest `record_offset` per `topic_partition` in existing rows.
StartPosition = Literal["earliest", "latest"] | datetime | DataFrame

# Maps Spark's Kafka source columns to table column names, where they differ.
KAFKA_COLUMNS = {
    "key": "record_key",
    "value": "record_value",
    "partition": "topic_partition",
    "offset": "record_offset",
    "timestamp": "record_ts",
    "timestampType": "timestamp_type",
}


class TopicSource(Protocol):
    """Interface for reading a topic as a streaming DataFrame."""

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: StartPosition,
        progress_dir: str,
        at_once: bool = False,
    ) -> DataFrame:
        """Stream records from `start` for the flow whose progress is stored in `progress_dir`.

        The start position is fixed on the first run; later runs resume from the checkpoint. A
        backlog is read in bounded micro-batches to limit reprocessing after an interruption, or
        in a single batch if `at_once` is set.
        """


@dataclass(frozen=True)
class Broker:
    """Kafka source using TLS and SCRAM authentication. Requires Spark's Kafka connector package.

    `partitions` maps each topic to its partition count. With it, a flow resuming from existing rows
    requests only the later offsets; without it, earlier records must be read and filtered out.
    """

    servers: str
    username: str
    password: str = field(repr=False)
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    login_module: str = "org.apache.kafka.common.security.scram.ScramLoginModule"
    partitions: Mapping[str, int] = field(default_factory=dict)

    def options(self, topic: str, start: str | datetime) -> dict[str, str]:
        """Build the reader options. Offsets that expire before being read don't fail the stream."""
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(round(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        else:
            start_options = {"startingOffsets": start}
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-256",
            "kafka.sasl.jaas.config": f"{self.login_module} required {credentials};",
            "subscribe": topic,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
            **start_options,
            **self.extra_options,
        }

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: StartPosition,
        progress_dir: str,
        at_once: bool = False,
    ) -> DataFrame:
        """See `TopicSource.stream`."""
        if isinstance(start, DataFrame):
            offsets = _persist_start_offsets(_get_end_offsets(start), progress_dir)
            records = self.stream(
                spark, topic, self._position(topic, offsets), progress_dir, at_once
            )
            return _filter_from_offsets(records, offsets)
        batch_size = RECORDS_PER_TASK * spark.sparkContext.defaultParallelism
        rate_limit = {} if at_once else {"maxOffsetsPerTrigger": str(batch_size)}
        options = rate_limit | self.options(topic, start)
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _position(self, topic: str, offsets: DataFrame) -> str:
        """Build `startingOffsets`. The connector needs explicit offsets to cover all partitions."""
        if topic not in self.partitions:
            return EARLIEST
        num_partitions = self.partitions[topic]
        known_offsets = dict(
            offsets.where(
                F.col("topic_partition").between(0, num_partitions - 1)
            ).collect()
        )
        return json.dumps(
            {
                topic: {
                    p: known_offsets.get(p, _EARLIEST_OFFSET)
                    for p in range(num_partitions)
                }
            }
        )


@dataclass(frozen=True)
class Replay:
    """Source that replays one or more topics from Parquet. New files are read as new records."""

    path: str

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: StartPosition,
        progress_dir: str,
        at_once: bool = False,
    ) -> DataFrame:
        """See `TopicSource.stream`."""
        records = filter_topic(
            read_stream_path(spark, self.path, schemas.RECORD, at_once), topic
        )
        if start == EARLIEST and not files.exists(spark, progress_dir):
            files.make_folder(spark, f"{progress_dir}/{EARLIEST}")
        if files.exists(spark, f"{progress_dir}/{EARLIEST}"):
            return records
        return _filter_from_offsets(
            records,
            _persist_start_offsets(self._offsets(spark, topic, start), progress_dir),
        )

    def _offsets(
        self, spark: SparkSession, topic: str, start: StartPosition
    ) -> DataFrame:
        if isinstance(start, DataFrame):
            return _get_end_offsets(start)
        existing_records = filter_topic(
            spark.read.schema(schemas.RECORD).parquet(self.path), topic
        )
        if isinstance(start, datetime):
            return _get_offsets_for_time(existing_records, start)
        if start in (EARLIEST, LATEST):
            return _get_end_offsets(
                existing_records if start == LATEST else existing_records.limit(0)
            )
        raise ValueError(f"not a start position: {start!r}")


def filter_topic(records: DataFrame, topic: str) -> DataFrame:
    """Return the records that belong to `topic`."""
    return records.where(F.col("topic") == topic)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename and select Spark's Kafka source columns to match the record schema."""
    return records.withColumnsRenamed(KAFKA_COLUMNS).select(*schemas.RECORD.names)


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


def _get_end_offsets(records: DataFrame) -> DataFrame:
    start_offset = F.max("record_offset") + 1
    return records.groupBy("topic_partition").agg(start_offset.alias("start_offset"))


def _get_offsets_for_time(records: DataFrame, timestamp: datetime) -> DataFrame:
    first_offset = F.min(
        F.when(F.col("record_ts") >= timestamp, F.col("record_offset"))
    )
    start_offset = F.coalesce(first_offset, F.max("record_offset") + 1)
    return records.groupBy("topic_partition").agg(start_offset.alias("start_offset"))


def _persist_start_offsets(offsets: DataFrame, progress_dir: str) -> DataFrame:
    """Save the per-partition offsets on the first run and return the same ones on every restart."""
    offsets_table = ParquetTable(
        offsets.sparkSession, f"{progress_dir}/start", offsets.schema
    )
    offsets_table.replace(offsets, "first-run")
    return offsets_table.read()


def _filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Drop records before their partition's start offset; keep unlisted partitions in full."""
    return (
        records.join(offsets, "topic_partition", "left")
        .where("start_offset IS NULL OR record_offset >= start_offset")
        .select(*schemas.RECORD.names)
    )
