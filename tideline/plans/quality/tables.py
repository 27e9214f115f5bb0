"""Tables that record data quality issues so that bad data doesn't have to fail a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import schemas
from tideline.concurrency import run_concurrently
from tideline.functions.columns import is_true
from tideline.operators import expectations
from tideline.plans.bronze.state import ROW_CHANGES
from tideline.plans.profiles.changes import (
    BAD_CAST,
    IS_ENGLISH,
    IS_NOT_ENGLISH,
    is_profile_change,
)
from tideline.plans.quality.payloads import validate_messages
from tideline.sources import scratch
from tideline.sources.change_feed import filter_change_types
from tideline.sources.tables import MaterializedView, ParquetTable
from tideline.streaming.flows import Target
from tideline.streaming.totals import RunningTotals


class RejectedChanges(ParquetTable):
    """Table of invalid changes and their raw payloads, rebalanced on write to avoid small files.

    Most are `skipped` by all profile tables. A change with a failed cast is still applied, with
    that field set to null.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "topic_partition int, record_offset bigint, ingest_time timestamp, change_type string,"
            " commit_version bigint, value_str string, reason string, skipped boolean"
        )
        super().__init__(spark, path, schema)
        self.target = Target(self.append, self._rejected)

    def _rejected(self, parsed: DataFrame) -> DataFrame:
        invalid_changes = filter_change_types(parsed, *ROW_CHANGES).where(
            "fault IS NOT NULL"
        )
        return (
            invalid_changes.withColumnsRenamed(
                {**schemas.PLAIN_COMMIT_NAMES, "fault": "reason"}
            )
            .withColumn("skipped", F.col("reason") != BAD_CAST)
            .select(*self.schema.names)
            .hint("rebalance")
        )


class ExpectationLog(RunningTotals):
    """Per-commit pass/fail counts for the language expectations on profiles and quarantine.

    `null_records` counts rows with no language, which are silently excluded from both tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "commit_version bigint, expectation string, dataset string,"
            " passed_records bigint, failed_records bigint, null_records bigint"
        )
        aggregations = dict.fromkeys(
            ["passed_records", "failed_records", "null_records"], F.sum
        )
        super().__init__(spark, path, schema, aggregations)
        self.target = Target(self.add, _evaluate_language_expectations)


def _evaluate_language_expectations(parsed: DataFrame) -> DataFrame:
    def evaluate(name: str, dataset: str, applies: Column, condition: str) -> Column:
        passed = F.expr(condition)
        return F.struct(
            applies.alias("applies"),
            F.lit(name).alias("expectation"),
            F.lit(dataset).alias("dataset"),
            is_true(passed).cast("int").alias("passed_records"),
            (~is_true(passed)).cast("int").alias("failed_records"),
            passed.isNull().cast("int").alias("null_records"),
        )

    results = F.array(
        evaluate("valid_language", "profiles", is_profile_change(), IS_ENGLISH),
        evaluate("english", "profiles_quarantine", F.col("parsed"), IS_NOT_ENGLISH),
    )
    version = F.col("_commit_version").alias("commit_version")
    return parsed.select(version, F.inline(results)).where("applies").drop("applies")


class ValidatedMessages:
    """Topic records split into `valid` and `invalid` tables, the latter with violation `reasons`."""

    def __init__(self, spark: SparkSession, path: str):
        invalid_schema = StructType([*schemas.RECORD]).add("reasons", "string")
        self.valid = MaterializedView(spark, f"{path}/valid", schemas.RECORD)
        self.invalid = MaterializedView(spark, f"{path}/invalid", invalid_schema)

    def refresh(self, records: DataFrame) -> None:
        """Deduplicate and validate a single topic's records, and write each to `valid` or `invalid`."""
        deduplicated = records.dropDuplicates(list(schemas.RECORD_KEY))
        with scratch.scope(records.sparkSession):
            validated = scratch.materialize(validate_messages(deduplicated))
            writes = [
                lambda: self.valid.refresh(validated.where("reasons = ''")),
                lambda: self.invalid.refresh(validated.where("reasons <> ''")),
            ]
            run_concurrently(records.sparkSession, writes)


class ExpectationSplit:
    """Rows of any schema split into `kept` and `quarantined`, with pass/fail counts in `metrics`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rules: expectations.Expectations,
    ):
        quarantine_schema = StructType([*schema]).add("failed", "string")
        metrics_schema = (
            "expectation string, passed_records bigint, failed_records bigint"
        )
        self.rules = rules
        self.kept = MaterializedView(spark, f"{path}/kept", schema)
        self.quarantined = MaterializedView(
            spark, f"{path}/quarantined", quarantine_schema
        )
        self.metrics = MaterializedView(spark, f"{path}/metrics", metrics_schema)

    def refresh(self, df: DataFrame) -> None:
        """Write each row to exactly one of `kept` and `quarantined`, and refresh the metrics."""
        writes = [
            lambda: self.kept.refresh(expectations.filter_passing_rows(df, self.rules)),
            lambda: self.quarantined.refresh(
                expectations.filter_failing_rows(df, self.rules)
            ),
            lambda: self.metrics.refresh(expectations.count_outcomes(df, self.rules)),
        ]
        run_concurrently(df.sparkSession, writes)
