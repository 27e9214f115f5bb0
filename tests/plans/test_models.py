"""Tests that evaluate the volume forecast and upgrade models on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql
from tests.rows import at, create_df, values
from tideline import schemas
from tideline.plans.models import queries
from tideline.plans.models.upgrades import score_upgrades
from tideline.plans.models.volume import WEEK_HOURS, forecast_week

CUTOFF = at(0)

# Baseline: score each test example with the training upgrade rate for its level and channel.
UPGRADE_RATES_SQL = """
    WITH versions AS (
        SELECT DISTINCT user_id, start_ts, start_commit_ts, preferences.notifications AS channel,
            list_position(['Free', 'Basic', 'Premium'], subscription_level) AS level
        FROM stored_history
    ), examples AS (
        SELECT level, channel, lead(level) OVER own > level AS upgraded,
            lead(start_ts) OVER own < TIMESTAMPTZ '2025-02-01 00:00:00+00' AS is_earlier
        FROM versions
        WINDOW own AS (PARTITION BY user_id ORDER BY start_ts, start_commit_ts)
        QUALIFY level < 3 AND upgraded IS NOT NULL
    )
    SELECT upgraded, coalesce(
        avg(upgraded::INT) FILTER (is_earlier) OVER (PARTITION BY level, channel), 0) AS score
    FROM examples QUALIFY NOT is_earlier
"""


def make_hourly_records(spark, counts_by_hour):
    """Build the given number of topic records per hour offset from CUTOFF, duplicating each."""
    hours_df = create_df(
        spark, "hour bigint, size bigint", counts_by_hour.items()
    ).where("size > 0")
    return hours_df.selectExpr(
        "hour", "explode(sequence(1, 2 * size)) AS n", "size"
    ).selectExpr(
        "'topic' AS topic",
        "0 AS topic_partition",
        "hour * 1000 + n % size AS record_offset",
        f"timestamp_seconds({CUTOFF.timestamp():.0f} + hour * 3600 + n % size) AS record_ts",
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    hours = np.arange(-4 * WEEK_HOURS, WEEK_HOURS)
    rate = (20 + 15 * np.sin(hours * 2 * np.pi / 24)) * np.where(
        hours // 24 % 7 < 2, 0.4, 1
    )
    counts = dict(zip(hours.tolist(), np.random.default_rng(0).poisson(rate).tolist()))
    forecast_df = forecast_week(make_hourly_records(spark, counts), CUTOFF)
    _, hour_starts, actual, baseline, forecast = map(
        np.array, zip(*values(forecast_df))
    )

    assert list(hour_starts) == [
        CUTOFF + timedelta(hours=hour) for hour in range(WEEK_HOURS)
    ]
    assert list(actual) == [counts[hour] for hour in range(WEEK_HOURS)]
    assert baseline[25] == pytest.approx(
        sum(counts[1 - 24 * day] for day in range(1, 8)) / 7
    )
    assert ((forecast - actual) ** 2).sum() < 0.6 * ((baseline - actual) ** 2).sum()

    train_df = make_hourly_records(
        spark, {hour: count for hour, count in counts.items() if hour < 0}
    )
    assert [
        row[-1] for row in values(forecast_week(train_df, CUTOFF))
    ] == pytest.approx(forecast)


@pytest.mark.parametrize("counts", [{-1: 1}, {-5000: 900}])
def test_sparse_history_yields_complete_near_zero_forecast(spark, counts):
    forecast = values(
        forecast_week(make_hourly_records(spark, counts), CUTOFF), "forecast"
    )
    assert len(forecast) == WEEK_HOURS
    assert all(0 <= value < 1 for value in forecast)


def test_forecast_beats_baseline_on_sample_topics(spark, data_root):
    forecast_df = queries.topic_volume_forecast(spark, str(data_root / "sf0.1"))
    sse_exprs = [f"sum(pow({name} - actual, 2))" for name in ("forecast", "baseline")]
    ((forecast_sse, baseline_sse),) = values(forecast_df, *sse_exprs)
    assert forecast_sse < baseline_sse


def compute_auc(scored_df):
    labels, scores = map(pd.Series, zip(*values(scored_df, "upgraded", "score")))
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def version(user_id, minute, level, channel=None):
    return {
        "user_id": str(user_id),
        "start_ts": at(minute),
        "start_commit_ts": at(minute),
        "subscription_level": level,
        "preferences": {"notifications": channel},
    }


def test_upgrade_model_learns_from_current_and_previous_versions(spark):
    rng, history = random.Random(0), []
    for user_id in range(3000):
        channel = rng.choice(["push", "sms", None])
        was_premium = rng.random() < 0.3
        upgraded = rng.random() < 0.1 + 0.2 * (channel == "push") + 0.5 * was_premium
        if was_premium:
            history.append(version(user_id, -9, "Premium"))
        history.append(version(user_id, -5, "Free", channel))
        history.append(
            version(user_id, user_id % 2 - 1, "Basic" if upgraded else "Free")
        )
    scored_df = score_upgrades(
        create_df(spark, schemas.HISTORY, history + history[:500]), CUTOFF
    )
    ((row_count, upgrade_rate, mean_score),) = values(
        scored_df, "count(*)", "avg(int(upgraded))", "avg(score)"
    )
    assert row_count == 1500
    assert mean_score == pytest.approx(upgrade_rate, abs=0.05)
    assert compute_auc(scored_df) > 0.75


def test_scores_only_versions_with_known_next_level_even_without_training_data(spark):
    levels = ["Free", "Premium", "Basic", "Free", "premium", "Basic", None, "Free"]
    history = [version("ann", minute, level) for minute, level in enumerate(levels)]
    scored_df = score_upgrades(create_df(spark, schemas.HISTORY, history), CUTOFF)
    assert values(scored_df, "start_ts", "upgraded", "score") == [
        (at(0), True, 0),
        (at(2), False, 0),
    ]


def test_upgrade_model_auc_matches_level_and_channel_baseline(spark, data_root):
    baseline = run_sql(UPGRADE_RATES_SQL, data_root / "sf0.1")
    scored_df = queries.subscription_upgrade_model(spark, str(data_root / "sf0.1"))
    assert scored_df.count() == baseline.num_rows
    min_auc = compute_auc(spark.createDataFrame(baseline)) - 0.01
    assert compute_auc(scored_df) >= min_auc > 0.7
