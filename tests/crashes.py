"""Fault injection helpers that simulate crashes and concurrent writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from unittest import mock

from pyspark.errors import StreamingQueryException

from tideline.sources import files

T = TypeVar("T")

MAX_ATTEMPTS = 50


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashes_in(folder: Path) -> Iterator[list[str]]:
    """Crash after each write is committed under `folder`, before a flow can record its progress.

    Yields a list that collects the committed paths.
    """
    original_rename = files.rename
    committed_paths = []

    def rename_then_crash(spark, source: str, target: str) -> None:
        original_rename(spark, source, target)
        if Path(target.removeprefix("file:")).is_relative_to(folder):
            committed_paths.append(target)
            raise Crash("simulated crash")

    with mock.patch.object(files, "rename", rename_then_crash):
        yield committed_paths


@contextmanager
def crashes_before_writes_in(folder: Path) -> Iterator[list[str]]:
    """Crash once per table in `folder`, after staging its first write. Yield the table paths."""
    original_rename, crashed_tables = files.rename, []

    def crash_or_rename(spark, source: str, target: str) -> None:
        table_dir = Path(target).parent
        if table_dir.is_relative_to(folder) and str(table_dir) not in crashed_tables:
            crashed_tables.append(str(table_dir))
            raise Crash("simulated crash")
        original_rename(spark, source, target)

    with mock.patch.object(files, "rename", crash_or_rename):
        yield crashed_tables


@contextmanager
def overtaken_by(rival: Callable[[], object]) -> Iterator[None]:
    """Simulate a race by running `rival` between the next write's final check and its rename."""
    original_rename = files.rename

    def rename_after_concurrent_write(*args: object) -> None:
        files.rename = original_rename
        rival()
        original_rename(*args)

    with mock.patch.object(files, "rename", rename_after_concurrent_write):
        yield


def retry_on_crash(job: Callable[..., T], *args: object) -> T:
    """Run `job`, retrying after each simulated crash for up to `MAX_ATTEMPTS` attempts."""
    for _ in range(MAX_ATTEMPTS):
        try:
            return job(*args)
        except (Crash, StreamingQueryException) as error:
            if "simulated crash" not in str(error):
                raise
    raise AssertionError("the job doesn't get on")
