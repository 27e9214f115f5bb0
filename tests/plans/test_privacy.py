"""Tests for user data erasure and user-level sampling."""

from tests.crashes import crashes_in, retry_on_crash
from tests.rows import at, change, create_df, landed, payload, values
from tideline import schemas
from tideline.plans.privacy.erasure import Erasure
from tideline.plans.privacy.queries import user_consistent_sample
from tideline.plans.privacy.users import sample_feed
from tideline.sources.datasets import BRONZE_CHANGES


def requests(spark, *user_ids):
    return create_df(
        spark,
        schemas.ERASURE_REQUESTS,
        [(n, user_id, at(n)) for n, user_id in enumerate(user_ids)],
    )


def test_erasure_matches_key_or_payload_and_reuses_original_requests(spark, tmp_path):
    retained_rows = [
        landed(1, "cy"),
        landed(2, "cy", value_str=payload("cy", referrer={"user_id": "ann"})),
    ]
    key_match = landed(3, value_str=None)
    payload_match = landed(4, record_key=None)
    two_user_match = landed(5, "ann", record_key=b"bo")
    tables = {
        "sink": create_df(
            spark,
            schemas.BRONZE,
            [*retained_rows, key_match, payload_match, two_user_match, landed(6)],
        ),
        "profile": create_df(spark, "user_id string", [("ann",), ("Ann",)]),
    }
    erasure = Erasure(spark, str(tmp_path), tables)
    with crashes_in(tmp_path):
        retry_on_crash(erasure.run, requests(spark, "ann", "bo", "ann"))

    report_df = erasure.run(requests(spark, "cy"))
    assert values(report_df) == [("ann", at(0), 4, 1), ("bo", at(1), 1, 0)]
    assert values(erasure.cleaned["sink"].read()) == values(
        create_df(spark, schemas.BRONZE, retained_rows)
    )
    assert values(erasure.cleaned["profile"].read()) == ["Ann"]


def test_sample_includes_all_rows_per_user_and_is_stable_as_data_grows(spark, folder):
    user_ids = [f"user-{n}" for n in range(2000)]
    folder.add(
        BRONZE_CHANGES,
        [change(landed(n, user_id), 1) for n, user_id in enumerate(user_ids[:1000])],
    )
    first_sample = values(user_consistent_sample(spark, folder.path), "user_id")
    folder.add(
        BRONZE_CHANGES,
        [change(landed(n, user_id), 2) for n, user_id in enumerate(user_ids)],
    )
    second_sample = values(user_consistent_sample(spark, folder.path))
    assert 160 < len(second_sample) < 240
    assert [row for row in second_sample if row[0] in user_ids[:1000]] == [
        (user_id, 2, 1, 2) for user_id in first_sample
    ]


def test_sample_preserves_truncates_and_schema(spark):
    changes = [change(landed(1)), change(landed(-1, value_str=None), 2, "truncate")]
    sample_df = sample_feed(
        create_df(spark, schemas.CHANGE_FEED, changes), fraction=0.0, seed=0
    )
    assert sample_df.columns == schemas.CHANGE_FEED.names
    assert values(sample_df, "_change_type") == ["truncate"]
