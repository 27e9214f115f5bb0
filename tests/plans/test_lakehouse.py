"""End-to-end pipeline tests, from the source topic to all downstream tables."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.crashes import crashes_in, retry_on_crash
from tests.rows import change, create_df, landed, make_record, values
from tideline import schemas
from tideline.plans.bronze.edits import delete_offsets
from tideline.plans.ingest.archive import purge_sink
from tideline.plans.runs.lakehouse import Lakehouse
from tideline.sources.datasets import BRONZE_CHANGES, TOPIC_RECORDS
from tideline.sources.topics import Replay

# Deliberately truncated JSON that cannot be parsed.
MALFORMED_PAYLOAD = b'{"user_id": "cut of'


@pytest.fixture
def topic(folder):
    return Replay(TOPIC_RECORDS.path(folder.path))


@pytest.fixture
def lakehouse(spark, tmp_path):
    return lambda **options: Lakehouse(
        spark, f"{tmp_path}/tables", f"{tmp_path}/sinks", **options
    )


def offsets(df):
    return values(
        df, "source.record_offset" if "source" in df.columns else "record_offset"
    )


def content(df):
    return sorted(map(repr, df.collect()))


def count_rows_by_table(tables):
    return {name: df.count() for name, df in tables.by_name().items()}


def test_update_recovers_from_crashes_and_is_idempotent(
    lakehouse, folder, topic, tmp_path
):
    changes = [
        change(landed(1)),
        change(landed(2, "bo")),
        change(landed(2, "bo"), 2, "delete"),
    ]
    new_records = [
        make_record(3),
        make_record(4, "cy", "fr"),
        make_record(5, record_value=MALFORMED_PAYLOAD),
    ]
    folder.add(TOPIC_RECORDS, [make_record(2, "bo"), *new_records])
    pipeline = lakehouse(existing_feed=folder.add(BRONZE_CHANGES, changes))

    with crashes_in(tmp_path):
        tables = retry_on_crash(pipeline.update, topic)
    expected_counts = {
        "profiles_bronze": 4,
        "profiles_cdf": 6,
        "profiles_sink": 5,
        "profiles": 1,
        "profiles_scd2": 4,
        "profiles_feed": 5,
        "profiles_scd2_feed": 8,
        "profiles_quarantine": 1,
        "profiles_rejects": 1,
        "expectation_metrics": 6,
        "profile_commits": 3,
        "deleted_records": 1,
        "deleted_count": 1,
        "offset_draw": 10,
    }
    assert count_rows_by_table(tables) == expected_counts
    assert offsets(tables.profiles.read()) == [3]
    assert values(tables.commits.read(), "commit_version", "rcrd_cnt") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert values(tables.deleted_count.read()) == [1]

    def list_files_by_table():
        return {name: sorted(df.inputFiles()) for name, df in tables.by_name().items()}

    files_before = list_files_by_table()
    pipeline.update(topic)
    assert list_files_by_table() == files_before


def test_full_refresh_recovers_old_and_deleted_records_unless_purged(
    lakehouse, folder, topic
):
    pipeline = lakehouse()
    folder.add(TOPIC_RECORDS, [make_record(1, "early")])
    pipeline.update(topic)
    folder.add(
        TOPIC_RECORDS,
        [make_record(2, "purged"), make_record(3, "deleted"), make_record(4, "kept")],
    )
    tables = pipeline.update(topic)
    assert offsets(tables.profiles.read()) == [2, 3, 4]
    assert offsets(tables.sink.read()) == [1, 2, 3, 4]

    delete_offsets(
        tables.bronze, create_df(pipeline.spark, "random_offsets long", [(2,)])
    )
    purge_sink(tables.sink, tables.bronze.read())
    delete_offsets(
        tables.bronze, create_df(pipeline.spark, "random_offsets long", [(3,)])
    )
    assert offsets(pipeline.update(topic).profiles.read()) == [4]

    refreshed_tables = pipeline.full_refresh(topic)
    assert offsets(refreshed_tables.profiles.read()) == [1, 3, 4]
    assert values(refreshed_tables.deleted_count.read()) == [0]


def test_bronze_delete_propagates_to_feeds_and_published_tables(
    spark, lakehouse, folder, topic
):
    folder.add(
        TOPIC_RECORDS, [make_record(1), make_record(2), make_record(3, "bo", "fr")]
    )
    pipeline = lakehouse()
    tables = pipeline.update(topic, "earliest")
    pipeline.publish("silver", "archive", "json")
    version = delete_offsets(
        tables.bronze, create_df(spark, "random_offsets long", [(2,)])
    )
    folder.add(TOPIC_RECORDS, [make_record(4, "cy")])
    pipeline.update(topic)

    def read_commit_changes(table):
        feed_df = table.read_feed(version).where(f"_commit_version = {version}")
        return values(feed_df, "_change_type", "source.record_offset")

    assert read_commit_changes(tables.profiles) == [("delete", 2)]
    assert read_commit_changes(tables.history) == [
        ("update_postimage", 2),
        ("update_preimage", 2),
    ]
    for file_format in ("json", "json", "orc"):
        table_names = pipeline.publish("silver", "archive", file_format)
        assert table_names["profiles_sink"] == "archive.profiles_sink"
        for name, table in zip(
            table_names.values(), (tables.sink, tables.profiles, tables.history)
        ):
            published_df = spark.newSession().table(name)
            assert published_df.schema == table.read().schema
            assert content(published_df) == content(table.read())
            assert all(file.endswith(file_format) for file in published_df.inputFiles())


def test_publish_does_not_overwrite_unrelated_table_with_same_name(
    spark, lakehouse, tmp_path
):
    spark.sql(f"CREATE NAMESPACE taken LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable("taken.profiles")
    with pytest.raises(ValueError, match="lies elsewhere"):
        lakehouse().publish("taken", "taken")
    assert spark.table("taken.profiles").count() == 3


def test_erasure_removes_user_from_all_tables_and_updates_continue(
    spark, lakehouse, folder, topic
):
    # The last two records identify the user only by key and only by payload, respectively.
    user_records = [
        make_record(1, "gone"),
        make_record(2, "gone"),
        make_record(3, "gone", "fr"),
    ]
    user_records += [
        make_record(4, "gone", record_value=MALFORMED_PAYLOAD),
        make_record(5, "gone", record_key=None),
    ]
    folder.add(
        TOPIC_RECORDS, [*user_records, make_record(6), make_record(7, record_value=b"")]
    )
    pipeline = lakehouse()
    tables = pipeline.update(topic, "earliest")
    delete_offsets(tables.bronze, create_df(spark, "random_offsets long", [(1,)]))

    expired_paths = tables.erase(
        create_df(spark, "user_id string", [("gone",), (None,)])
    )
    folder.add(TOPIC_RECORDS, [make_record(8)])
    for name, df in pipeline.update(topic).by_name().items():
        assert "gone" not in repr(df.collect()), name
        assert not [
            file
            for file in df.inputFiles()
            if any(path in file for path in expired_paths)
        ]
    assert offsets(tables.rejects.read()) == [7]
    assert offsets(tables.bronze.read()) == [6, 7, 8]
    # The first run archived its records twice, from the topic and from bronze.
    assert offsets(tables.sink.read()) == [6, 6, 7, 7, 8]
    assert offsets(tables.history.read()) == [6, 8]
    assert values(tables.deleted_count.read()) == [0]


def test_strict_mode_fails_before_writing_to_profile_tables(lakehouse, folder):
    changes = [
        change(landed(1)),
        change(landed(2, value_str=MALFORMED_PAYLOAD.decode())),
    ]
    tables = lakehouse(existing_feed=folder.add(BRONZE_CHANGES, changes)).tables()
    with pytest.raises(
        StreamingQueryException, match="malformed payload .* at offset 2"
    ):
        tables.propagate(strict=True)
    assert tables.profiles.read().isEmpty() and tables.history.read().isEmpty()

    tables.propagate()
    assert offsets(tables.profiles.read()) == [1]
    assert offsets(tables.rejects.read()) == [2]


def test_profile_tables_have_structs_and_column_comments(lakehouse):
    tables = lakehouse().tables()
    assert tables.profiles.read().schema == schemas.PROFILE
    assert tables.history.read().schema == schemas.HISTORY
