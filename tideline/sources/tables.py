"""Parquet tables with atomic, idempotent writes.

A write is staged, then published as `<number>/<kind>-<write id>` by renaming the outer directory.
Readers never see a partial write, and if two writers use the same number, only one succeeds.
A write whose ID already exists is skipped, so replaying a micro-batch is safe.
Published files are immutable, so a DataFrame is a snapshot of the table at the time it was read.
The file system must support atomic directory renames.
"""

import re
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline.sources import files, scratch

APPEND = "append"
REPLACE = "replace"
# Replaces every live directory except the first, which usually holds most of the data.
COMPACT = "fold"

_SEEDED_MARKER = "_marks/seeded"
_WRITE_ID_PATTERN = r"[A-Za-z0-9_.-]+"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"(\d+)/({APPEND}|{REPLACE}|{COMPACT})-({_WRITE_ID_PATTERN})"
)

Saver = Callable[[DataFrame, str], None]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies the table during a write that depends on its contents."""


class Write(NamedTuple):
    """Metadata for one published write and its directory."""

    number: int
    kind: str
    write_id: str
    path: str


class ParquetTable:
    """A Parquet table that supports appends and full overwrites.

    `seed` is the path to existing Parquet data that the table starts from. It is read in place and
    never modified, so adopting a large table requires no copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        seed: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self.seed = seed

    def writes(self) -> list[Write]:
        """Return all published writes, oldest first."""
        names = files.list_child_names(self.spark, self.path, "*/*")
        if _SEEDED_MARKER in names and not self.seed:
            raise ValueError(
                f"{self.path} continues existing data, which must be named each time"
            )
        matches = map(_WRITE_FOLDER_PATTERN.fullmatch, names)
        return sorted(
            Write(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        )

    def find(self, write_id: str) -> Write | None:
        """Return the published write with this ID, or None."""
        return next(
            (write for write in self.writes() if write.write_id == write_id), None
        )

    def live_paths(self, before_write: int | None = None) -> list[str]:
        """Return the snapshot's paths: the last overwrite (or else the seed) and later writes.

        If `before_write` is given, only writes with a lower number are considered.
        """
        paths = [self.seed] if self.seed else []
        for write in takewhile(
            lambda write: write.number != before_write, self.writes()
        ):
            if write.kind != APPEND:
                paths = paths[:1] if write.kind == COMPACT else []
            paths.append(write.path)
        return paths

    def superseded_paths(self) -> list[str]:
        """Return the directories a retention policy may expire once readers and flows finish."""
        live_paths = set(self.live_paths())
        return [write.path for write in self.writes() if write.path not in live_paths]

    def read(self) -> DataFrame:
        """Read the table. If it has no data yet, return an empty DataFrame with its schema."""
        return self.read_paths(self.live_paths())

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given paths with the table's schema."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self, df: DataFrame, write_id: str, write_number: int | None = None
    ) -> None:
        """Append `df`, matching columns by name.

        Concurrent appends are allowed. If `write_number` is given, the write is published under
        that number, and fails if another writer has already reached it.
        """
        self.publish(df, APPEND, write_id, write_number)

    def replace(self, df: DataFrame, write_id: str) -> None:
        """Overwrite the table with `df`."""
        self.publish(df, REPLACE, write_id, self.next_number())

    def rewrite(
        self, operation: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the current rows and overwrite the table with the result.

        Fails if there is a concurrent write, to avoid losing that write's rows.
        """
        write_number = self.next_number()
        with scratch.scope(self.spark):
            self.publish(
                transform(self.read()),
                REPLACE,
                f"{operation}-{write_number}",
                write_number,
            )

    def compact(self) -> None:
        """Compact a table that spans multiple directories into one with fewer, larger files."""
        if len(self.live_paths()) > 1:
            self.rewrite("compaction", lambda df: df.hint("rebalance"))

    def next_number(self) -> int:
        """Return the next write number in the sequence."""
        return _next_write_number(self.writes())

    def publish(
        self,
        df: DataFrame,
        kind: str,
        write_id: str,
        write_number: int | None,
        save: Saver = lambda df, output_dir: df.write.parquet(output_dir),
    ) -> None:
        """Stage and publish a write of any kind under `write_number`, or the next number if None."""
        if not re.fullmatch(_WRITE_ID_PATTERN, write_id):
            raise ValueError(
                f"a write id may hold letters, digits, '_', '.' and '-': {write_id!r}"
            )
        if self.find(write_id):
            return
        if self.seed:
            files.make_folder(self.spark, f"{self.path}/{_SEEDED_MARKER}")
        with files.temporary_folder(self.spark, f"{self.path}/_staging") as staging_dir:
            save(
                df.select(*self.schema.names).to(self.schema),
                f"{staging_dir}/{kind}-{write_id}",
            )
            while not self._take_place(staging_dir, write_id, write_number):
                if write_number is not None:
                    raise ConcurrentWriteError(
                        f"{self.path} changed during write {write_id}"
                    )

    def _take_place(
        self, staging_dir: str, write_id: str, write_number: int | None
    ) -> bool:
        """Try to publish a staged write. Return True on success or if it is already published."""
        writes = self.writes()
        next_number = _next_write_number(writes)
        if any(write.write_id == write_id for write in writes):
            return True
        if write_number is not None and write_number < next_number:
            return False
        try:
            files.rename(
                self.spark,
                staging_dir,
                f"{self.path}/{write_number or next_number:010d}",
            )
        except FileExistsError:
            return False
        return True


class MaterializedView(ParquetTable):
    """A stored query result that stays the same for all readers until the next refresh."""

    def refresh(self, df: DataFrame) -> None:
        """Compute `df` and overwrite the stored result."""
        self.rewrite("refresh", lambda _: df)


def _next_write_number(writes: Sequence[Write]) -> int:
    return writes[-1].number + 1 if writes else 1


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a schema or DDL string to an all-nullable schema, as Parquet reads return it."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).drop("id").to(schema.toNullable()).limit(0)
