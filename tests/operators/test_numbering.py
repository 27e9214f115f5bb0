"""Tests for row numbering and running totals across partitions."""

from itertools import accumulate

from pyspark.sql import functions as F

from tests.rows import get_max_partition_rows, values
from tideline.operators.numbering import number_rows, with_running_total


def test_row_numbers_are_ordered_consecutive_and_distributed(wide):
    numbered = number_rows(wide.range(0, 2000, 1, 3), F.desc("id"))
    assert numbered.size == 2000
    assert values(numbered.rows, "position", "id") == [
        (n + 1, 1999 - n) for n in range(2000)
    ]
    assert get_max_partition_rows(numbered.rows) < 500


def test_running_total_accumulates_across_range_partitions(wide):
    value_col = F.expr("nullif(id % 7 - 4, 0)")
    totals_df = with_running_total(
        wide.range(0, 2000, 1, 3), "total", value_col, F.asc("id")
    )
    expected = accumulate(n % 7 - 4 for n in range(2000))
    assert values(totals_df) == list(enumerate(expected))
