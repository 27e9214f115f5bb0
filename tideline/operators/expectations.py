"""Data quality expectations: named row-level conditions. A null result counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import all_of, is_true
from tideline.functions.text import concat_matching_labels

# Maps each expectation name to its SQL condition.
Expectations = Mapping[str, str]


def filter_passing_rows(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the rows that pass every expectation."""
    return df.where(all_of(map(F.expr, expectations.values())))


def filter_failing_rows(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the rows that fail any expectation, with the failed expectation names in `failed`."""
    checks = {
        name: is_true(F.expr(condition)) for name, condition in expectations.items()
    }
    failed_names = concat_matching_labels(
        {name: ~condition for name, condition in checks.items()}
    )
    return df.where(~all_of(checks.values())).withColumn("failed", failed_names)


def count_outcomes(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Count `passed_records` and `failed_records` in a single pass, one row per expectation."""
    outcomes = [
        F.struct(
            F.lit(name).alias("expectation"),
            F.count_if(F.expr(condition)).alias("passed_records"),
            F.count_if(~is_true(F.expr(condition))).alias("failed_records"),
        )
        for name, condition in expectations.items()
    ]
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
