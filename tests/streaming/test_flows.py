"""Tests for exactly-once delivery in streaming flows."""

import pytest

from tests.crashes import crashes_in, retry_on_crash
from tests.rows import make_record, values
from tideline import schemas
from tideline.sources.datasets import TOPIC_RECORDS
from tideline.sources.tables import ParquetTable
from tideline.streaming.flows import Target, fan_out, run_flow


@pytest.fixture
def table(strained, tmp_path):
    return ParquetTable(strained, f"{tmp_path}/table", schemas.RECORD)


def test_batch_replay_after_crash_is_idempotent(table, tmp_path, folder):
    folder.add(TOPIC_RECORDS, [make_record(1), make_record(1)])
    folder.add(TOPIC_RECORDS, [make_record(2)])
    stream_df = TOPIC_RECORDS.stream(table.spark, folder.path)
    target = Target(table.append)
    with crashes_in(tmp_path) as crashes:
        retry_on_crash(run_flow, stream_df, f"{tmp_path}/flow", target)
    assert len(crashes) == 2
    assert values(table.read(), "record_offset") == [1, 1, 2]


def test_write_ids_do_not_collide_across_flows_to_same_table(table, tmp_path, folder):
    folder.add(TOPIC_RECORDS, [make_record(1)])
    stream_df = TOPIC_RECORDS.stream(table.spark, folder.path)
    for flow_name in ("first", "second", "first"):
        run_flow(stream_df, f"{tmp_path}/{flow_name}", Target(table.append))
    assert values(table.read(), "record_offset") == [1, 1]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="topic_records"):
        TOPIC_RECORDS.stream(spark, str(tmp_path))


def test_fan_out_writes_remaining_targets_when_one_fails(spark, tmp_path):
    def fail_write(df, write_id):
        raise OSError("disk full")

    table = ParquetTable(spark, str(tmp_path), "id bigint")
    targets = [Target(fail_write), Target(table.append, lambda df: df.where("id > 0"))]
    with pytest.raises(OSError, match="disk full"):
        fan_out(spark.range(3), "batch", targets)
    assert values(table.read()) == [1, 2]
