"""Tests for sessionizing messages into bursts."""

from datetime import timedelta

from tests.rows import at, make_record, values
from tideline.sources.datasets import TOPIC_RECORDS
from tideline.streaming.bursts import BurstTable
from tideline.streaming.flows import run_flow


def test_late_record_merges_bursts_and_redelivery_is_deduplicated(
    spark, tmp_path, folder
):
    bursts = BurstTable(spark, f"{tmp_path}/bursts", gap=timedelta(minutes=30))
    stream_df = TOPIC_RECORDS.stream(spark, folder.path)

    def process_batch(*minutes):
        folder.add(TOPIC_RECORDS, [make_record(minute) for minute in minutes])
        run_flow(stream_df, f"{tmp_path}/flow", bursts.target)
        return values(bursts.read(), "first_ts", "last_ts", "record_count")

    assert process_batch(0, 10, 70, 80, 200) == [
        (at(0), at(10), 2),
        (at(70), at(80), 2),
    ]
    assert process_batch(40, 200) == [(at(0), at(80), 5)]
