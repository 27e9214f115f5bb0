"""Tests for the Kafka and replay topic sources. All hostnames and credentials are fake."""

import pytest

from tests.rows import at, create_df, make_record, values
from tideline import schemas
from tideline.sources.datasets import TOPIC_RECORDS
from tideline.sources.tables import ParquetTable
from tideline.sources.topics import EARLIEST, LATEST, Broker, Replay, from_kafka_columns
from tideline.streaming.flows import Target, run_flow

BROKER = Broker("broker.example:9093", "reader", 'not a "real" pass\\word')


def test_kafka_source_uses_tls_and_scram_authentication():
    assert BROKER.options("profiles", LATEST) == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.scram.ScramLoginModule required"
            r' username="reader" password="not a \"real\" pass\\word";'
        ),
        "subscribe": "profiles",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
    }


def test_kafka_source_supports_starting_timestamp():
    options = BROKER.options("profiles", at(0))
    assert options["startingTimestamp"] == "1740787200000"
    assert "startingOffsets" not in options


def test_kafka_source_repr_omits_password():
    assert "real" not in repr(BROKER)


def test_kafka_columns_map_to_record_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int"
    )
    records_df = from_kafka_columns(
        create_df(spark, kafka_schema, [tuple(make_record(1).values())])
    )
    assert records_df.toArrow().to_pylist() == [make_record(1)]


@pytest.mark.parametrize(
    ("start", "first_run"),
    [(EARLIEST, [1, 2, 3, 4]), (LATEST, []), (at(2), [2, 3])],
    ids=str,
)
def test_replay_applies_start_position_once_then_resumes_from_checkpoint(
    spark, tmp_path, folder, start, first_run
):
    table = ParquetTable(spark, f"{tmp_path}/table", schemas.RECORD)
    checkpoint_dir = f"{tmp_path}/flow"

    def run_replay(start, *new_records):
        source = Replay(folder.add(TOPIC_RECORDS, list(new_records)))
        run_flow(
            source.stream(spark, "profiles", start, checkpoint_dir),
            checkpoint_dir,
            Target(table.append),
        )
        return values(table.read(), "record_offset")

    def make_old_record(offset, partition):
        return make_record(offset, topic_partition=partition, record_ts=at(0))

    login_record = make_record(9, topic="logins")
    assert (
        run_replay(
            start,
            make_record(1),
            make_record(2),
            make_old_record(3, 0),
            make_old_record(4, 1),
            login_record,
        )
        == first_run
    )
    other_start = EARLIEST if start == LATEST else LATEST
    assert run_replay(
        other_start, make_old_record(5, 0), make_old_record(6, 1), make_old_record(7, 2)
    ) == [*first_run, 5, 6, 7]
