"""Random edge-case tables that satisfy only the key constraints.

Low-cardinality values produce many ties, late rows, duplicates, nulls and conflicts, and one hot
user accounts for over a third of the rows. All users and malformed messages are synthetic.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from tests.rows import payload
from tideline import schemas
from tideline.sources import datasets

USER_IDS = ["hot"] * 10 + [
    "ann",
    "Ann",
    " ann",
    "",
    "17",
    "bo",
    "cy",
    "di",
    "ed",
    "zoë",
    "😀",
    "～",
]
LANGUAGES = ["en"] * 8 + ["fr", "de", "EN", " en", "en-US", "en_GB", "eng", "", None]
LEVELS = ["Free", "Free", "Basic", "Basic", "Premium", "premium", None]
CHANNELS = ["email", "sms", "push", "fax", None]
EMAILS = ["a@x.example", " A@X.example ", "b@x.example", "É@x.example", "é@x.example"]
INVALID_EMAILS = ["nobody@mail.invalid", "no address", None]
TOPICS = (
    ["profiles"] * 5
    + ["logins"] * 3
    + ["hello-world", "__broker.connect.logs", "Profiles"]
)
CHANGE_TYPES = (
    ["insert"] * 6 + ["delete"] * 3 + ["update_preimage", "update_postimage", "INSERT"]
)
VERSIONS = [1, 2, 10, 11, 29, 30, 31, 49, 50, 51, 77]
INSERT_ONLY_VERSIONS = [2, 31]

MALFORMED_PAYLOADS = [
    None,
    "",
    "plain text",
    "null",
    "17",
    '"ann"',
    '[{"user_id": "ann"}]',
    '{"user_id": "ann"',
    '{"user_id": "ann"} and more',
    '{"user_id": "ann"}}',
    '{"user_id": "ann", "user_id": "bo"}',
    '{"user_id": "ann", "extra": [{"a": 1, "a": 2}]}',
    '{"USER_ID": "ann", "preferences": {"language": "fr"}}',
    ' {\n"\\u0075ser_id" : "ann", "preferences": {"language": "\\u0065n"}} ',
    "{}",
]
EDGE_CASE_FIELDS = [
    {"user_id": ...},
    {"user_id": None},
    {"user_id": 17},
    {"email": "two@at@signs"},
    {"email": None, "first_name": ...},
    {"last_name": '"quoted" \\ 1.50 \U0001f600', "subscription_level": True},
    {"last_login": "2025-03-09T02:30:00"},
    {"last_login": "2025-03-01T23:59:59.123456789-03:30"},
    {"last_login": "2025-02-30T00:00:00Z"},
    {"last_login": 1740787200},
    {"registration_date": "2023-02-29"},
    {"registration_date": "2024-2-1"},
    {"preferences": "en"},
    {"preferences": [{"language": "en"}]},
    {"preferences": None},
    {"preferences": {"notifications": False}},
    {
        "referrer": {"user_id": "bo", "language": "fr", "deep": {"er": 1}},
        "tags": [1, "x"],
    },
    {"preferences.language": "en"},
]

# Timestamps cluster around replay start times, snapshot times and DST transitions.
DAYS = [
    datetime(2025, *day, tzinfo=timezone.utc)
    for day in [(1, 31), (2, 1), (3, 9), (3, 30)]
]
MINUTE_OFFSETS = [-1440, -30, 0, 0, 30, 60, 330, 1440]


def generate_edge_case_tables(seed: int) -> list[tuple[datasets.Dataset, list[dict]]]:
    """Return a (dataset, rows) pair for each table, with the rows in random order."""
    rng = _RandomDataGenerator(seed)
    feed_key = [*schemas.BRONZE_KEY, "_change_type", "_commit_version"]
    change_feed = rng.table(rng.change, 500, feed_key) + [
        rng.truncate(10, 0),
        rng.truncate(49, 2),
    ]
    erasure_user_ids = ["hot", "ann", "ann", "17", "", "zoë", "unknown", None]
    requests = [
        {"request_id": request_id, "user_id": user_id, "requested_at": rng.time()}
        for request_id, user_id in enumerate(erasure_user_ids)
    ]
    offsets = [None, *(rng.offset() for _ in range(15))]
    return [
        (
            datasets.TOPIC_RECORDS,
            rng.table(rng.sent, 400, ["topic", *schemas.RECORD_KEY]),
        ),
        (datasets.BRONZE_CHANGES, change_feed),
        (
            datasets.SINK_RECORDS,
            rng.table(rng.landed, 200, ["record_id", "ingest_time"]),
        ),
        (
            datasets.STORED_PROFILES,
            rng.table(rng.profile, 20, ["user_id"], repeats=False),
        ),
        (datasets.STORED_HISTORY, rng.table(rng.version, 300, schemas.VERSION_KEY)),
        (
            datasets.OFFSET_DELETES,
            [{"round_id": 1, "random_offsets": offset} for offset in offsets],
        ),
        (datasets.ERASURE_REQUESTS, requests),
    ]


class _RandomDataGenerator(random.Random):
    previous: dict | None = None

    def table(
        self,
        make_row: Callable[[], dict],
        size: int,
        key_cols: Sequence[str],
        repeats: bool = True,
    ) -> list[dict]:
        rows_by_key, self.previous = {}, None
        for _ in range(size):
            self.previous = make_row()
            rows_by_key.setdefault(
                tuple(self.previous[name] for name in key_cols), self.previous
            )
        rows = list(rows_by_key.values())
        if repeats:
            rows += self.choices(rows, k=size // 10) + rows[:1] * (size // 4)
        self.shuffle(rows)
        return rows

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def or_null(self, value: object) -> object:
        return None if self.chance(0.1) else value

    def time(self) -> datetime:
        jitter = timedelta(
            minutes=self.choice(MINUTE_OFFSETS),
            microseconds=self.choice([0, 0, -1, 1500]),
        )
        return self.choice(DAYS) + jitter

    def offset(self, num_offsets: int = 60) -> int:
        return 2**31 - 30 + self.randrange(num_offsets)

    def text(self, user_id: str) -> str | None:
        if self.chance(0.1):
            return self.choice(MALFORMED_PAYLOADS)
        overrides = self.choice(EDGE_CASE_FIELDS) if self.chance(0.25) else {}
        fields = {"subscription_level": self.choice(LEVELS), **overrides}
        return payload(user_id, self.choice(LANGUAGES), **fields)

    def landed(self) -> dict:
        user_id = self.choice(USER_IDS)
        text = self.text(user_id)
        return {
            "record_id": f"id-{self.randrange(120)}",
            "record_key": self.or_null(
                (self.choice(USER_IDS) if self.chance(0.1) else user_id).encode()
            ),
            "record_value": self.or_null(None if text is None else text.encode()),
            "topic": "profiles",
            "topic_partition": self.randrange(3),
            "record_offset": self.offset(),
            "record_ts": self.time(),
            "timestamp_type": self.randrange(2),
            "value_str": text,
            "ingest_time": (
                DAYS[2] if self.chance(0.8) else DAYS[3] + timedelta(microseconds=10)
            ),
        }

    def sent(self) -> dict:
        position = {
            "topic_partition": self.randrange(1, 4),
            "record_offset": self.offset(90),
        }
        if self.previous and self.chance(0.1):
            return {**self.previous, **position}
        row = {**self.landed(), **position, "topic": self.choice(TOPICS)}
        if self.chance(0.1):
            row[self.choice(["record_key", "record_value"])] = self.choice(
                [b"\xff\xfe", b"a\xc3"]
            )
        return row

    def change(self) -> dict:
        version = self.choice(VERSIONS)
        change_type = (
            "insert" if version in INSERT_ONLY_VERSIONS else self.choice(CHANGE_TYPES)
        )
        # Adjacent commits can share a timestamp, and a single commit can have two timestamps.
        commit_ts = DAYS[2] + timedelta(hours=version // 2 + self.chance(0.05))
        commit = {
            "_change_type": change_type,
            "_commit_version": version,
            "_commit_timestamp": commit_ts,
        }
        return {**self.landed(), **commit}

    def truncate(self, version: int, day_index: int) -> dict:
        null_fields = dict.fromkeys(["record_key", "record_value", "value_str"])
        marker = {
            "_change_type": "truncate",
            "_commit_version": version,
            "record_offset": -1,
        }
        return {**self.change(), **null_fields, **marker, "record_ts": DAYS[day_index]}

    def profile(self) -> dict:
        preferences = {
            "language": self.choice(LANGUAGES),
            "notifications": self.choice(CHANNELS),
        }
        source = {
            "topic": "profiles",
            "topic_partition": self.or_null(self.randrange(2)),
            "record_offset": self.or_null(self.offset(3)),
            "record_ts": self.or_null(self.time()),
        }
        return {
            "user_id": self.choice(USER_IDS),
            "email": self.choice(EMAILS if self.chance(0.04) else INVALID_EMAILS),
            "first_name": self.or_null("First"),
            "last_name": self.or_null("Last"),
            "last_login": self.or_null(self.time()),
            "registration_date": self.or_null(date(2024, 2, 29)),
            "preferences": self.or_null(preferences),
            "subscription_level": self.choice(LEVELS),
            "source": self.or_null(source),
        }

    def version(self) -> dict:
        def random_commit_ts() -> datetime:
            return DAYS[2] + timedelta(
                hours=self.choice([-900, -880, -24, 0, 5, 15, 25, 500])
            )

        prev_row = self.previous
        if (
            prev_row
            and prev_row["end_ts"]
            and prev_row["end_commit_ts"]
            and self.chance(0.5)
        ):
            start = {
                "start_ts": prev_row["end_ts"],
                "start_commit_ts": prev_row["end_commit_ts"],
            }
            row = {**prev_row, **start, "last_login": self.or_null(self.time())}
        else:
            row = {
                **self.profile(),
                "start_ts": self.time(),
                "start_commit_ts": random_commit_ts(),
            }
        end = (
            row["start_ts"] + timedelta(seconds=1) if self.chance(0.5) else self.time()
        )
        return {
            **row,
            "end_ts": self.or_null(end),
            "end_commit_ts": self.or_null(random_commit_ts()),
        }
