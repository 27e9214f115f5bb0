"""Hand-computed expected results for queries that would otherwise be checked only against SQL."""

import hashlib
from dataclasses import replace

import pytest

from tests.rows import DataFolder, at, change, landed, payload, make_record, values
from tideline.plans.bronze.state import VALIDITY_CDC_CONFIG
from tideline.plans.catalog import discover_queries
from tideline.sources import datasets

QUERIES = discover_queries()
MINUTE_MS = 60_000
MINUTES_PER_DAY = 24 * 60

# Each record's event time in minutes equals its offset. All are ingested at minute 1000.
ANN = landed(1)
ANN_AGAIN = landed(5)
BO = landed(2, "bo", "fr")
CY = landed(3, "cy", None)
UNREADABLE = landed(6, value_str="{")
ANN_LATE = landed(4)
ANN_EDITED = landed(5, value_str=payload(nickname=7))
CHANGE_FEED = [
    *[change(row, 1) for row in (ANN, ANN_AGAIN, ANN_AGAIN, BO, CY, UNREADABLE)],
    *[change(row, 2, "delete") for row in (ANN, BO, CY, UNREADABLE)],
    change(ANN_AGAIN, 4, "update_preimage"),
    change(ANN_EDITED, 4, "update_postimage"),
    change(landed(-1, value_str=None), 5, "truncate"),
    change(ANN_LATE, 7),
    change(BO, 7),
    change(ANN_EDITED, 7, "delete"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("worked"))
    folder.add(datasets.BRONZE_CHANGES, CHANGE_FEED)
    return lambda name, session=spark, **options: QUERIES[name](
        session, folder.path, **options
    )


def test_commit_history(run):
    assert values(run("commit_history")) == [
        (1, at(1001), "WRITE", 6, 0, 0, 6),
        (2, at(1002), "DELETE", 0, 4, 0, 2),
        (4, at(1004), "UPDATE", 0, 0, 1, 2),
        (5, at(1005), "TRUNCATE", 0, 0, 0, 2),
        (7, at(1007), "MERGE", 2, 1, 0, 3),
    ]


def test_row_lifetimes(run):
    columns = "record_offset", "from_version", "to_version", "closed_by"
    assert values(run("bronze_row_lifetimes"), *columns) == [
        (1, 1, 2, "delete"),
        (2, 1, 2, "delete"),
        (2, 7, None, None),
        (3, 1, 2, "delete"),
        (4, 7, None, None),
        (5, 1, 4, "update_postimage"),
        (5, 4, 7, "delete"),
        (6, 1, 2, "delete"),
    ]


def test_row_lifetimes_with_custom_cdc_config(run):
    config = replace(
        VALIDITY_CDC_CONFIG,
        keys=["record_id"],
        sequence_by=["_commit_timestamp"],
        tie_break=[],
        delete_when="_change_type <> 'insert'",
        except_columns=["value_str"],
    )
    lifetimes_df = run("bronze_row_lifetimes", rules=config).where("record_id = 'id-5'")
    assert values(lifetimes_df) == [("id-5", at(1001), at(1004), "update_postimage")]
    composite_df = run(
        "bronze_row_lifetimes",
        rules=replace(config, sequence_by=["topic", "record_ts"]),
    )
    assert composite_df.schema["to_version"].dataType.names == ["topic", "record_ts"]


def test_current_rows_and_ingest_latency(run, strained):
    assert values(run("bronze_current_rows"), "position", "record_offset") == [
        (1, 4),
        (2, 2),
    ]
    assert values(run("average_ingest_latency")) == [(2, 997 * MINUTE_MS)]
    # The seven latest changes all belong to deleted rows, so the query must extend its lookback.
    latest_df = run("newest_records_latency", strained, count=1)
    assert values(latest_df, "record_offset", "latency_ms") == [(4, 996 * MINUTE_MS)]


def test_late_changes(run):
    assert values(run("late_changes")) == [
        (0, 4, at(1000), 7, "ann", at(4), at(5), MINUTE_MS)
    ]


def test_delete_effects(run):
    assert values(run("delete_effects"), "record_offset", "user_id", "effect") == [
        (1, "ann", "stale"),
        (2, "bo", "quarantined"),
        (3, "cy", "no_language"),
        (5, "ann", "effective"),
        (6, None, "unusable"),
    ]


def test_expectation_metrics(run):
    assert values(run("expectation_metrics").drop("dataset")) == [
        (1, "english", 1, 4, 1),
        (1, "valid_language", 3, 2, 1),
        (2, "english", 1, 2, 1),
        (2, "valid_language", 1, 2, 1),
        (4, "english", 0, 2, 0),
        (4, "valid_language", 1, 0, 0),
        (7, "english", 1, 2, 0),
        (7, "valid_language", 2, 1, 0),
    ]


def test_commit_effects_on_profiles_and_history(run):
    assert values(run("silver_commit_effects")) == [
        ("profiles", 1, 1, 0, 0, 1),
        ("profiles", 2, 0, 0, 0, 1),
        ("profiles", 4, 0, 1, 0, 1),
        ("profiles", 5, 0, 0, 0, 1),
        ("profiles", 7, 0, 0, 1, 0),
        ("profiles_scd2", 1, 4, 0, 0, 4),
        ("profiles_scd2", 2, 0, 3, 0, 4),
        ("profiles_scd2", 4, 1, 1, 0, 5),
        ("profiles_scd2", 5, 0, 0, 0, 5),
        ("profiles_scd2", 7, 2, 1, 0, 7),
    ]


def test_delete_propagation(spark, folder):
    rows = [
        landed(1),
        landed(2),
        landed(3, "bo"),
        landed(4, "cy"),
        landed(5, "cy", "fr"),
    ]
    folder.add(
        datasets.BRONZE_CHANGES, [change(row) for row in [*rows, landed(6, "di")]]
    )
    folder.add(
        datasets.OFFSET_DELETES,
        [{"round_id": 1, "random_offsets": n} for n in (1, 3, 5)],
    )
    assert values(QUERIES["delete_propagation"](spark, folder.path)) == [
        ("ann", 1, True, True, True, True),
        ("bo", 1, True, False, True, False),
        ("cy", 1, True, True, True, False),
    ]


def test_schema_drift_and_evolution(spark, tmp_path, folder):
    old_json = '{"user_id": "a", "tags": ["x", "y"], "referrer": {"user_id": 1.50, "deep": {"er": 1}}}'
    new_json = '{"user_id": "a", "tags": [1], "referrer": "b", "preferences": {"theme": "dark"}}'
    first = landed(1, value_str=old_json)
    second = landed(2, value_str=new_json)
    feed = [
        change(first, 70),
        change(first, 70),
        change(second, 71),
        change(first, 72, "delete"),
    ]
    folder.add(datasets.BRONZE_CHANGES, feed)
    assert values(QUERIES["payload_schema_drift"](spark, folder.path)) == [
        ("preferences", "object", True, 1, 71, 71),
        ("preferences.theme", "string", False, 1, 71, 71),
        ("referrer", "object", False, 2, 70, 70),
        ("referrer", "string", False, 1, 71, 71),
        ("referrer.deep", "object", False, 2, 70, 70),
        ("referrer.user_id", "number", False, 2, 70, 70),
        ("tags", "array", False, 3, 70, 71),
        ("user_id", "string", True, 3, 70, 71),
    ]
    query = QUERIES["history_schema_evolution"]
    evolved_df, rerun_df = (
        query(spark, folder.path, f"{tmp_path}/root") for _ in range(2)
    )
    assert values(evolved_df) == [
        ("a", at(1), at(1070), None, "1.50", "x,y", True),
        ("a", at(2), at(1071), "dark", None, None, False),
    ]
    assert sorted(rerun_df.inputFiles()) == sorted(evolved_df.inputFiles())


def test_parse_rejects_and_contract_check_agree_on_edge_case_payloads(spark, folder):
    # The first two payloads are crafted to look valid to a parser that stops after one JSON value.
    profile = '{"user_id":"a","preferences":{"language":"en"}}'
    timestamps = [
        "2016-12-31T23:59:60Z",
        "20250301T000000Z",
        "2025-03-01T23:59:00+23:59",
    ]
    payloads = [f"{profile},50", f"{profile},51]", payload(email={"x": 1.5})]
    payloads += [payload(last_login=timestamp) for timestamp in timestamps]
    rows = [
        landed(n, value_str=text, record_value=text.encode())
        for n, text in enumerate(payloads)
    ]
    folder.add(datasets.BRONZE_CHANGES, [change(row) for row in rows])
    folder.add(datasets.TOPIC_RECORDS, rows)

    parsed_df = QUERIES["profile_changes_parse"](spark, folder.path)
    assert values(parsed_df, "record_offset", "parsed", "email", "last_login") == [
        (0, False, None, None),
        (1, False, None, None),
        (2, True, '{"x":1.5}', at(0)),
        (3, True, "ann@mail.example", at(0).replace(year=2017, month=1)),
        (4, True, "ann@mail.example", at(0)),
        (5, True, "ann@mail.example", at(0)),
    ]
    rejects_df = QUERIES["payload_rejects"](spark, folder.path)
    assert values(rejects_df, "record_offset", "reason") == [
        (0, "malformed"),
        (1, "malformed"),
    ]
    validated_df = QUERIES["payload_contract_check"](spark, folder.path)
    reasons = ["not_object", "not_object", "type:email", "", "format:last_login", ""]
    assert values(validated_df, "record_offset", "reasons") == list(enumerate(reasons))


def stored(user, offset=None, language="en", **columns):
    source = {
        "topic_partition": 0,
        "record_offset": offset,
        "record_ts": offset and at(offset),
    }
    timestamps = {"start_ts": at(offset or 0), "start_commit_ts": at(0)}
    preferences = language and {"language": language}
    return {
        "user_id": user,
        "preferences": preferences,
        "source": source,
        **timestamps,
        **columns,
    }


def test_stored_profile_and_history_queries(spark, folder):
    profiles = [stored("b", 1), stored("B", 1), stored("c", 2), stored("a")]
    history = [stored("b", 1), stored("b", 1), stored("b", 2, None, email=" x")]
    history += [stored("B", 1, end_ts=at(2)), stored("c", 3, "fr"), stored("a")]
    folder.add(datasets.STORED_PROFILES, profiles)
    folder.add(
        datasets.STORED_HISTORY, [*history, stored("d", 1), stored("e", 1, "EN")]
    )

    latest_df = QUERIES["profiles_newest_first"](spark, folder.path)
    assert values(latest_df, "position", "user_id", "profile_count") == [
        (position, user, 4) for position, user in enumerate("cBba", 1)
    ]
    assert values(QUERIES["profiles_history_consistency"](spark, folder.path)) == [
        ("B", 0, "orphan"),
        ("a", 1, "outdated"),
        ("b", 2, "match"),
        ("c", 1, "language_changed"),
        ("d", 1, "missing"),
        ("e", 1, "filtered"),
    ]
    assert values(QUERIES["history_field_changes"](spark, folder.path)) == [
        ("b", at(2), at(0), "email", None, " x"),
        ("b", at(2), at(0), "language", "en", None),
    ]


def test_layer_reconciliation_and_monitoring_streams(spark, folder):
    on_time = make_record(1, record_ts=at(1001 - MINUTES_PER_DAY))
    late = make_record(2, record_ts=at(1000 - MINUTES_PER_DAY))
    pending = make_record(3, record_value=None)
    logins = [
        make_record(n, topic="logins", record_value=b"x" * n) for n in (10, 59, 59, 60)
    ]
    folder.add(datasets.TOPIC_RECORDS, [on_time, late, pending, pending, *logins])
    feed = [change(landed(n)) for n in (1, 2, 4)] + [change(landed(2), 2, "delete")]
    folder.add(datasets.BRONZE_CHANGES, feed)
    folder.add(
        datasets.SINK_RECORDS, [landed(4, record_id="other"), *map(landed, (4, 5, 6))]
    )

    yesterday, today = at(-1).date(), at(0).date()
    assert values(QUERIES["layer_reconciliation"](spark, folder.path)) == [
        (yesterday, True, False, False, 1),
        (yesterday, True, True, False, 1),
        (today, False, False, True, 2),
        (today, False, True, True, 1),
        (today, True, False, False, 1),
    ]
    status_df = QUERIES["stream_landing_check"](spark, folder.path)
    assert values(status_df, "record_offset", "landed_at", "status") == [
        (1, at(1001), "on_time"),
        (2, at(1001), "late"),
        (3, None, "pending"),
    ]
    hourly_throughput = values(QUERIES["stream_topic_throughput"](spark, folder.path))
    assert [row for row in hourly_throughput if row[2] >= at(0)] == [
        ("logins", 0, at(0), 3, 0, 128, 59),
        ("logins", 0, at(60), 1, 0, 60, 60),
        ("profiles", 0, at(0), 2, 2, 0, 0),
    ]


def test_record_id_audit(spark, folder):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    # The null key is skipped, but the empty value keeps its separator.
    id_hash_input = "||profiles||0||1||2025-03-01 00:00:00.6||0"
    columns = {
        "record_key": None,
        "record_value": b"",
        "value_str": "",
        "record_ts": at(0.01),
    }
    ids = [sha256(id_hash_input), "wrong"]
    folder.add(
        datasets.SINK_RECORDS,
        [landed(1, record_id=record_id, **columns) for record_id in ids * 2],
    )
    row_hash_input = f"{id_hash_input}||||2025-03-01 16:40:00"
    assert values(QUERIES["record_id_audit"](spark, folder.path)) == [
        (
            record_id,
            at(1000),
            ids[0],
            record_id == ids[0],
            sha256(f"{record_id}||{row_hash_input}"),
        )
        for record_id in ids
    ]
