"""File and directory operations for any file system supported by the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, as required by the catalog."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def sql_literal(path: str) -> str:
    """Quote and escape `path` as a SQL string literal."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def list_child_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return sorted relative paths matching a glob such as `*/*`, or [] if `path` is missing."""
    escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped}/{pattern}")
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted(
        "/".join(match.split("/")[-1 - pattern.count("/") :]) for match in matches
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a non-empty directory. If several renames race for `target`, only one succeeds."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    # If the target already exists, Hadoop moves the source inside it instead of failing.
    _, nested_path = _resolve_hadoop_path(spark, f"{target}/{source_path.getName()}")
    moved = fs.rename(source_path, target_path)
    if moved and not fs.exists(nested_path):
        return
    if moved:
        fs.rename(nested_path, source_path)
    if fs.exists(target_path):
        raise FileExistsError(target)
    raise OSError(f"could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory path under `parent` and delete it on exit.

    These are the only directories the library ever deletes.
    """
    temp_dir = f"{parent}/tmp-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
