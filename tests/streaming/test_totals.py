"""Tests for running aggregates across batches."""

from pyspark.sql import functions as F

from tests.rows import create_df, values
from tideline.streaming.totals import RunningTotals

SCHEMA = "name string, total bigint, peak bigint"


def test_running_totals_skip_replayed_batches_and_group_null_keys(spark, tmp_path):
    totals = RunningTotals(
        spark, str(tmp_path), SCHEMA, {"total": F.sum, "peak": F.max}
    )
    batches = {
        "one": [("a", 1, 9), ("a", 1, 2), (None, 1, 1)],
        "two": [(None, 5, 5), ("b", 1, 1)],
    }
    for write_id in ("one", "two", "one"):
        totals.add(create_df(spark, SCHEMA, batches[write_id]), write_id)
    assert values(totals.read()) == [(None, 6, 5), ("a", 2, 9), ("b", 1, 1)]
