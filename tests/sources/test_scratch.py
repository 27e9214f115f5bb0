"""Tests for scratch storage in the shared directory."""

from types import SimpleNamespace

import pytest

from tideline.concurrency import run_concurrently
from tideline.sources import files, scratch


def test_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file():
        return scratch.materialize(spark.range(1)).inputFiles()[0]

    unscoped_file = write_scratch_file()
    with scratch.scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(files.exists(spark, file) for file in scoped_files)
    assert not any(files.exists(spark, file) for file in scoped_files)
    assert files.exists(spark, unscoped_file)


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "rows").startswith(
        "hdfs:///shared/tideline/rows-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_cluster_session({}), "rows")
