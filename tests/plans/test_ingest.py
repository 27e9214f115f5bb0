"""Tests for topic ingestion, archiving to the sink and backfilling from it."""

from datetime import datetime, timezone
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamReader

from tests.compare import assert_same_rows, run_sql
from tests.crashes import crashes_in, retry_on_crash
from tests.rows import at, change, create_df, landed, make_record, values
from tideline import schemas
from tideline.plans.catalog import expand_sql
from tideline.plans.ingest import queries
from tideline.plans.ingest.archive import repair_gaps
from tideline.plans.ingest.compacted import LatestValues
from tideline.plans.ingest.landing import TopicIngest, ingest_topics, table_name
from tideline.sources.datasets import BRONZE_CHANGES, SINK_RECORDS, TOPIC_RECORDS
from tideline.sources.topics import EARLIEST, KAFKA_COLUMNS, Broker, Replay


@pytest.fixture
def new_ingest(strained, tmp_path):
    paths = f"{tmp_path}/tables", f"{tmp_path}/sinks"
    return lambda **options: TopicIngest(strained, "profiles", *paths, **options)


def test_ingest_adds_id_decoded_value_and_ingest_time(spark, awkward_dir):
    start_time = datetime.now(timezone.utc)
    bronze_df = queries.topic_bronze_ingest(spark, awkward_dir)
    expected_sql = expand_sql(
        "WITH records AS (SELECT * FROM {{since_replay_start}} WHERE topic = 'profiles')"
        " SELECT * FROM {{landed}}"
    )
    assert_same_rows(
        bronze_df.drop("ingest_time").toArrow(), run_sql(expected_sql, awkward_dir)
    )
    (ingest_time,) = set(values(bronze_df, "ingest_time"))
    assert start_time < ingest_time < datetime.now(timezone.utc)


def test_broker_ingest_uses_kafka_connector(spark, tmp_path, folder):
    # Use dummy credentials and mock the connector with a file stream that has the same columns.
    broker = Broker("broker.example:9093", "reader", "made-up")
    folder.add(TOPIC_RECORDS, [make_record(5), make_record(9)])
    column_mapping = {
        internal_name: kafka_name for kafka_name, internal_name in KAFKA_COLUMNS.items()
    }
    kafka_df = TOPIC_RECORDS.stream(spark, folder.path).withColumnsRenamed(
        column_mapping
    )

    with mock.patch.object(DataStreamReader, "format") as mock_format:
        mock_format.return_value.options.return_value.load.return_value = kafka_df
        report_df = queries.secured_broker_ingest(
            spark, "unused", f"{tmp_path}/root", broker
        )
    mock_format.assert_called_once_with("kafka")
    options = broker.options("profiles", "latest")
    mock_format.return_value.options.assert_called_once_with(
        **options, maxOffsetsPerTrigger=mock.ANY
    )
    assert values(report_df) == [("profiles", 0, 5, 9, 2, 3, "broker")]


def test_kafka_source_resumes_after_ingested_offsets(spark, tmp_path, folder):
    # Use dummy credentials and mock the connector with a file stream of topic records.
    broker = Broker(
        "broker.example:9093", "reader", "made-up", partitions={"profiles": 2}
    )
    ingested_df = create_df(
        spark, TOPIC_RECORDS.schema, [make_record(5), make_record(9)]
    )
    with mock.patch.object(DataStreamReader, "format") as mock_format:
        mock_options = mock_format.return_value.options
        mock_options.return_value.load.return_value = TOPIC_RECORDS.stream(
            spark, folder.path
        )
        broker.stream(spark, "profiles", ingested_df, str(tmp_path), at_once=True)
    assert (
        mock_options.call_args.kwargs["startingOffsets"]
        == '{"profiles": {"0": 10, "1": -2}}'
    )
    assert "maxOffsetsPerTrigger" not in mock_options.call_args.kwargs


def test_replay_respects_start_time(spark, folder):
    folder.add(TOPIC_RECORDS, [make_record(5), make_record(9)])
    for start, first_offset in ((None, 5), (at(6), 9)):
        report_df = queries.secured_broker_ingest(spark, folder.path, start=start)
        assert values(report_df, "first_offset") == [first_offset]


def test_interrupted_history_load_resumes_from_last_batch(strained, tmp_path, folder):
    for offset in range(3):
        source = Replay(folder.add(TOPIC_RECORDS, [make_record(offset)]))
    ingest = TopicIngest(
        strained, "profiles", f"{tmp_path}/tables", f"{tmp_path}/sinks"
    )
    with crashes_in(tmp_path / "sinks") as crashes:
        retry_on_crash(ingest.load_history, source)
    assert len(crashes) == 3
    assert values(ingest.sink.read(), "record_offset") == [0, 1, 2]
    ingest.land(source, EARLIEST, at_once=True)
    assert values(ingest.bronze.read(), "_commit_version") == [1, 1, 1]


def test_table_name_sanitizes_and_validates_topic_name():
    assert table_name("__broker.connect-logs") == "__broker_connect_logs"
    with pytest.raises(ValueError, match="not a topic name"):
        table_name("../profiles")


def test_rejects_topics_with_colliding_table_names(spark, tmp_path):
    with pytest.raises(ValueError, match="share"):
        ingest_topics(
            spark, Replay("unused"), ["a-b", "a.b"], str(tmp_path), str(tmp_path)
        )


def test_backfill_from_missing_sink_is_empty(spark, tmp_path):
    bronze_df = queries.bronze_backfill(spark, str(tmp_path))
    assert bronze_df.schema == schemas.BRONZE
    assert bronze_df.isEmpty()


def test_history_load_and_backfill_run_only_once(new_ingest, folder):
    ingest = new_ingest()
    for offset in (1, 2):
        ingest.load_history(Replay(folder.add(TOPIC_RECORDS, [make_record(offset)])))
        ingest.backfill()
    assert values(ingest.sink.read(), "record_offset") == [1]
    assert values(ingest.bronze.read(), "record_offset") == [1]


def test_mixed_commit_is_skipped_even_when_inserts_arrive_separately(
    new_ingest, folder
):
    folder.add(BRONZE_CHANGES, [change(landed(1), 1), change(landed(2), 2)])
    ingest = new_ingest(
        existing_feed=folder.add(BRONZE_CHANGES, [change(landed(1), 2, "delete")])
    )
    ingest.copy_to_sink()
    assert values(ingest.sink.read(), "record_offset") == [1]


def test_records_are_deduplicated_across_flows_and_runs(new_ingest, folder):
    ingest = new_ingest(
        existing_sink=folder.add(SINK_RECORDS, [landed(1)]), land_once=True
    )
    ingest.backfill()
    for offsets in ([1, 2, 2], [2, 3, 1]):
        source = Replay(
            folder.add(TOPIC_RECORDS, [make_record(offset) for offset in offsets])
        )
        ingest.land(source, EARLIEST)
    assert values(ingest.bronze.read(), "record_offset") == [1, 2, 3]


def test_repair_fills_offset_gaps_without_restoring_deleted_records(new_ingest, folder):
    changes = [change(landed(offset)) for offset in (1, 2, 5)] + [
        change(landed(2), 2, "delete")
    ]
    bronze = new_ingest(existing_feed=folder.add(BRONZE_CHANGES, changes)).bronze
    archived_rows = [landed(offset) for offset in (0, 2, 3, 6)] + [
        landed(3, ingest_time=at(500))
    ]
    sink_df = create_df(bronze.spark, schemas.BRONZE, archived_rows)
    recovered_df = bronze.read_commit(repair_gaps(bronze, sink_df))
    assert values(recovered_df, "record_offset", "ingest_time") == [(3, at(500))]
    assert repair_gaps(bronze, sink_df) is None


def test_null_key_records_are_stored_separately(spark, tmp_path):
    latest = LatestValues(spark, str(tmp_path))
    records = [
        make_record(1, record_key=None),
        make_record(2, record_key=b"", record_value=b""),
    ]
    latest.target.write(create_df(spark, schemas.RECORD, records), "batch")
    assert values(latest.keyless.read(), "record_offset") == [1]
    assert values(latest.values.read(), "record_offset") == [2]
