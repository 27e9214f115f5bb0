"""Tests for the as-of join against a brute-force reference."""

import random

from tests.rows import create_df, values
from tideline.operators.asof import asof_join


def test_joins_latest_state_at_or_before_fact_time(strained):
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["a", "b", None]
    facts = [
        (n, rng.choice([*keys, "unknown"]), rng.randrange(200)) for n in range(400)
    ]
    states = [
        (rng.choice(keys), rng.randrange(20, 200, 10), rank) for rank in range(60)
    ]
    joined_df = asof_join(
        create_df(strained, "id int, key string, time int", facts + facts[:50]),
        create_df(strained, "key string, since int, rank int", states + states[:10]),
        keys=["key"],
        fact_time="time",
        state_order=["since", "rank"],
    )

    def get_latest_state(key, time):
        candidates = [
            state[1:]
            for state in states
            if key and state[0] == key and state[1] <= time
        ]
        return max(candidates, default=(None, None))

    expected = [(n, *get_latest_state(key, time)) for n, key, time in facts]
    assert values(joined_df, "id", "state.since", "state.rank") == expected
