"""Erase users from every table that contains their data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.concurrency import run_concurrently
from tideline.operators.grouping import union_by_name
from tideline.operators.skew import LookupTable
from tideline.plans.profiles.changes import with_payload_fields
from tideline.sources import scratch
from tideline.sources.tables import ParquetTable

_REQUESTS_SCHEMA = "user_id string, first_requested_at timestamp"


class ErasedUsers:
    """Finds and removes the rows of the users listed in erasure requests.

    Rows are matched on `user_id`. Raw records are matched on either the record key or the
    payload's user id, and are parsed only once, into a narrow table.
    """

    def __init__(self, requests: DataFrame):
        self._users = LookupTable(
            requests.select("user_id").dropna().distinct(), ["user_id"]
        )

    def claims_on(self, table: DataFrame) -> DataFrame:
        """Return a `user_id` for each match between a row of `table` and a requested user."""
        if "user_id" in table.columns:
            return self._users.join_to(table.select("user_id"), "left_semi")
        owner_ids = F.expr(
            "array_except(array(string(record_key), user_id), array(NULL))"
        )
        record_owners = with_payload_fields(table, "user_id").select(
            "record_key", _content(), F.explode(owner_ids).alias("user_id")
        )
        return self._users.join_to(self._users.prepare(record_owners), "left_semi")

    def remove_from(
        self, table: DataFrame, matches: DataFrame | None = None
    ) -> DataFrame:
        """Return `table` without the requested users' rows, shuffling it at most once.

        Pass `matches` to reuse a materialized result of `claims_on`.
        """
        if "user_id" in table.columns:
            return self._users.join_to(table, "left_anti").select(*table.columns)
        df = table
        matches = self.claims_on(table) if matches is None else matches
        if self._users.is_small:
            # A few users can still have many records, but nearly all of those match by key.
            keyed = table.withColumn("user_id", F.col("record_key").cast("string"))
            df = self._users.join_to(keyed, "left_anti")
            matches = matches.where("NOT user_id <=> string(record_key)")
        hash_lookup = LookupTable(matches.select("_content").distinct(), ["_content"])
        return hash_lookup.join_to(df.select("*", _content()), "left_anti").select(
            *table.columns
        )

    def check_gone(self, table: DataFrame, name: str) -> None:
        """Raise if `table` still contains rows of an erased user."""
        if remaining_count := self.claims_on(table).count():
            raise RuntimeError(
                f"erased users still have {remaining_count} rows in {name}"
            )


class Erasure:
    """An erasure job that writes a cleaned copy of each table under `root`.

    Inputs are never modified and requests are snapshotted on the first attempt, so an interrupted
    job can be rerun to complete the same output. Table owners must retire the original tables.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self.tables = tables
        self.requests = ParquetTable(spark, f"{root}/requests", _REQUESTS_SCHEMA)
        self.cleaned = {
            name: ParquetTable(spark, f"{root}/tables/{name}", df.schema)
            for name, df in tables.items()
        }
        self._counts = {
            name: ParquetTable(
                spark, f"{root}/counts/{name}", f"user_id string, {name}_rows long"
            )
            for name in tables
        }

    def run(self, requests: DataFrame) -> DataFrame:
        """Erase the requested users and return their removed row counts as `<table>_rows`."""
        first_requested_at = F.min("requested_at").alias("first_requested_at")
        valid_requests = requests.where("user_id IS NOT NULL")
        self.requests.replace(
            valid_requests.groupBy("user_id").agg(first_requested_at), "frozen"
        )
        with scratch.scope(self.spark):
            users = ErasedUsers(self.requests.read())
            run_concurrently(
                self.spark, (partial(self._clean, name, users) for name in self.tables)
            )

        count_cols = [f"{name}_rows" for name in self.tables]
        return (
            union_by_name(
                self.requests.read(),
                *(counts.read() for counts in self._counts.values()),
            )
            .groupBy("user_id")
            .agg(
                *[
                    F.max(column).alias(column)
                    for column in ("first_requested_at", *count_cols)
                ]
            )
            .fillna(0, count_cols)
        )

    def _clean(self, name: str, users: ErasedUsers) -> None:
        # Counts are written last, so they also mark the table as cleaned and verified.
        if self._counts[name].writes():
            return
        table = self.tables[name]
        cleaned = self.cleaned[name]
        matches = scratch.materialize(users.claims_on(table))
        cleaned.replace(users.remove_from(table, matches), "erased")
        users.check_gone(cleaned.read(), name)
        counts = matches.groupBy("user_id").agg(F.count("*").alias(f"{name}_rows"))
        self._counts[name].replace(counts, "erased")


def _content() -> Column:
    """Hash the key and payload, which together determine the owners of a raw record."""
    key = F.coalesce(F.hex("record_key"), F.lit("none"))
    return F.unhex(F.sha2(F.concat_ws(" ", key, "value_str"), 256)).alias("_content")
