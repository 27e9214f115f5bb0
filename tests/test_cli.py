"""Tests for the command-line interface."""

import pytest

from tests.rows import make_record, values
from tideline.cli import PASSWORD_ENV_VAR, main
from tideline.plans.catalog import discover_queries
from tideline.plans.runs.lakehouse import Lakehouse
from tideline.sources.datasets import TOPIC_RECORDS


def test_delete_and_restore_propagate_on_next_update(spark, tmp_path, folder, capsys):
    path_args = ["--root", f"{tmp_path}/tables", "--sink-root", f"{tmp_path}/sinks"]
    update_args = ["update", *path_args, "--replay", TOPIC_RECORDS.path(folder.path)]
    folder.add(TOPIC_RECORDS, [make_record(1, "ann"), make_record(2, "bo")])
    main([*update_args, "--start", "earliest"])
    main(["delete-drawn", *path_args])
    assert "deleted in version 3" in capsys.readouterr().out
    main(update_args)
    main(["compact", *path_args])

    statement = (
        "FROM profiles |> SELECT user_id, (SELECT cnt FROM deleted_count) AS deleted"
    )
    main(["sql", *path_args, statement, "--output", f"{tmp_path}/result"])
    assert values(spark.read.parquet(f"{tmp_path}/result")) == [("bo", 1)]

    tables = Lakehouse(spark, f"{tmp_path}/tables", f"{tmp_path}/sinks").tables()
    main(["purge-sink", *path_args])
    assert values(tables.sink.read(), "record_offset") == [2]
    main(["restore", *path_args, "2"])
    main(update_args)
    assert values(tables.profiles.read(), "user_id") == ["ann", "bo"]
    assert values(tables.sink.read(), "record_offset") == [1, 2]


def test_ingest_accepts_arbitrary_topic(spark, tmp_path, folder):
    replay_path = folder.add(TOPIC_RECORDS, [make_record(1, topic="page-views")])
    path_args = ["--root", f"{tmp_path}/tables", "--sink-root", f"{tmp_path}/sinks"]
    main(["ingest", *path_args, "--replay", replay_path, "page-views"])
    sink_df = spark.read.parquet(f"{tmp_path}/sinks/page_views_sink/*/*")
    assert values(sink_df, "record_offset") == [1]


def test_query_prints_result(spark, awkward_dir, capsys):
    main(["query", "consumer_lag", awkward_dir])
    assert "pending_records" in capsys.readouterr().out


def test_query_with_root_updates_table_incrementally(spark, tmp_path, folder):
    for offset in (1, 2):
        folder.add(TOPIC_RECORDS, [make_record(offset, topic="hello-world")])
        main(
            ["query", "sample_topic_ingest", folder.path, "--root", f"{tmp_path}/root"]
        )
    assert values(
        spark.read.parquet(f"{tmp_path}/root/hello_world/*/*"), "record_offset"
    ) == [1, 2]


def test_every_query_is_listed_with_a_description(capsys):
    main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_kafka_source_requires_credentials(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    path_args = ["--root", str(tmp_path), "--sink-root", str(tmp_path)]
    with pytest.raises(SystemExit, match=PASSWORD_ENV_VAR):
        main(["update", *path_args, "--servers", "broker.example:9093"])
