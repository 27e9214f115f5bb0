"""Audit trail for a bronze table: commit history and deleted records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import schemas
from tideline.operators.numbering import with_running_total
from tideline.sources.change_feed import filter_change_types
from tideline.sources.tables import ParquetTable
from tideline.streaming.flows import Target
from tideline.streaming.totals import RunningTotals

DELETED_COUNT_SCHEMA = "cnt bigint"

# A commit is labelled 'MERGE' unless all of its rows map to the same operation below.
_OPERATIONS = {
    schemas.INSERT: "WRITE",
    schemas.DELETE: "DELETE",
    schemas.UPDATE_PREIMAGE: "UPDATE",
    schemas.UPDATE_POSTIMAGE: "UPDATE",
    schemas.TRUNCATE: "TRUNCATE",
}


class CommitCounts(RunningTotals):
    """Row counts per commit and change type, maintained from the change feed stream."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.rename_fields(schemas.COMMIT, schemas.PLAIN_COMMIT_NAMES).add(
            "rcrd_cnt", "long"
        )
        super().__init__(spark, path, schema, {"rcrd_cnt": F.sum})
        self.target = Target(self.add, _to_commit_counts)


class DeletedRecords(ParquetTable):
    """Full images of deleted rows with commit metadata, maintained from the change feed stream."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.rename_fields(schemas.CHANGE_FEED, schemas.PLAIN_COMMIT_NAMES)
        super().__init__(spark, path, schema)
        self.target = Target(self.append, deleted_rows)

    def count(self) -> DataFrame:
        """Return the number of deletes recorded so far in the column `cnt`."""
        return self.read().agg(F.count("*").alias("cnt"))


def deleted_rows(feed: DataFrame) -> DataFrame:
    """Return the feed's deletes, with the commit columns renamed to non-reserved names."""
    return filter_change_types(feed, schemas.DELETE).withColumnsRenamed(
        schemas.PLAIN_COMMIT_NAMES
    )


def describe_history(feed: DataFrame) -> DataFrame:
    """Return one row per commit with its operation, change counts and resulting table row count."""
    operation_map = F.create_map(
        *[F.lit(item) for pair in _OPERATIONS.items() for item in pair]
    )
    operation = F.coalesce(
        F.try_element_at(operation_map, F.col("_change_type")), F.lit("MERGE")
    )

    def sum_row_counts(change_type: str, alias: str) -> Column:
        row_count = F.when(
            F.col("_change_type") == change_type, F.col("rows")
        ).otherwise(0)
        return F.sum(row_count).alias(alias)

    commits = (
        feed.groupBy(F.col("_commit_version").alias("commit_version"), "_change_type")
        .agg(F.count("*").alias("rows"), F.max("_commit_timestamp").alias("time"))
        .groupBy("commit_version")
        .agg(
            F.max("time").alias("commit_timestamp"),
            F.when(F.min(operation) == F.max(operation), F.min(operation))
            .otherwise("MERGE")
            .alias("operation"),
            sum_row_counts(schemas.INSERT, "inserted"),
            sum_row_counts(schemas.DELETE, "deleted"),
            sum_row_counts(schemas.UPDATE_POSTIMAGE, "updated"),
        )
    )
    row_count_delta = F.col("inserted") - F.col("deleted")
    return with_running_total(
        commits, "table_rows", row_count_delta, F.asc("commit_version")
    )


def _to_commit_counts(feed: DataFrame) -> DataFrame:
    commits = feed.select(*schemas.COMMIT.names).withColumnsRenamed(
        schemas.PLAIN_COMMIT_NAMES
    )
    return commits.withColumn("rcrd_cnt", F.lit(1))
