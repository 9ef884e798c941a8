"""A small dataset of edge-case rows. All names, texts and malformed documents are synthetic.

Values are sampled from short lists, so duplicates, ties, nulls and boundary cases occur together.
"""

import json
from datetime import datetime, timedelta
from hashlib import sha256
from random import Random

from activitymart.schema import COUNT_COLUMNS

USER_IDS = [
    "u1",
    "u1",
    "u1",
    "u2",
    "u3",
    "U3",
    "u4",
    "u5",
    "u6",
    "é",
    "😀",
    "￮",
    "",
    None,
]
POST_IDS = ["p1", "p1", "p1", "P1", "", None, *(f"p{i}" for i in range(2, 12))]
TEXTS = [
    "hi",
    "hi",
    "nice, one",
    "a },b $ [c] k=v",
    "two\nlines",
    "ünï 😀",
    "null",
    "",
    None,
]
LABELS = [
    "Tea",
    "tea",
    " tea ",
    "\ttea",
    "TÉA",
    "rain",
    "Ünï",
    "sun",
    "map",
    "",
    " ",
    None,
]
AGES = [
    "30",
    "30",
    " 42\t",
    "-1",
    "+7",
    "27.5",
    "abc",
    "NULL",
    "",
    "2147483648",
    "٣٠",
    None,
]
TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00.000Z",
    "2024-03-10T08:00:00+05:30",
    "2024-07-01T00:15:00-00:30",
    " 2024-07-01T01:00:00.250\n",
    "2024-07-31T23:59:59.999999",
    "2024-08-15",
    "2024-11-03T01:30:00",
    "1969-12-31T23:59:59.5",
    "2024-02-30",
    "2024-07-01T24:00:00",
    "2024-07-01T10:00:00}",
    "01/07/2024",
    "0000-00-00 00:00:00",
    "NULL",
    "",
    None,
]
REACTIONS = [
    {"like": 3, "love": 1},
    {"love": 1, "like": 3},
    {"like": 3, "love": 1, "sad": None},
    {"like": 3, "love": 1, "sad": 0},
    {"like": 2147483647, "wow": 2147483647},
    {"Like": 5, "care": 2},
    {"angry": -4},
    {},
    None,
]
EXPORT_TIMES = [
    datetime(2024, 7, 1, 0),
    datetime(2024, 7, 1, 0, 45),
    datetime(2024, 7, 1, 1),
    datetime(2024, 7, 31, 23),
    datetime(2024, 8, 15),
    datetime(2024, 9, 2, 5),
]
CORRUPT_LINES = [
    None,
    "",
    " ",
    "{}",
    "null",
    "17",
    '"text"',
    "plain text",
    '[{"user_id": "u1"}]',
    '{"user_id": "u1"',
    '{"user_id": "u1"} trailing',
    '{"user_id": "u1"}, {"user_id": "u2"}',
    '{"user_id": "u1"}]}',
    "{'user_id': 'u1'}",
    '{"user_id": 5, "age": 27.5, "name": true, "email": {"a": [1]}}',
    '{"user_id": "u1", "posts": "none"}',
    '{"user_id": "u1", "posts": {}}',
    '{"user_id": "u1", "posts": [7]}',
    '{"posts": [{"shares": "12"}]}',
    '{"posts": [{"shares": 1.0}]}',
    '{"posts": [{"shares": "many"}]',
    '{"posts": [{"tags": "a"}]}',
    '{"posts": [{"reactions": []}]}',
    '{"posts": [{"reactions": {"like": 2147483648}}]}',
    '{"posts": [{"comments": ["hi"]}]}',
    '{"posts": [null, {"comments": [null], "tags": [1, null]}], "extra": [[{"deep": 1e3}]]}',
]
MALFORMED_DOCUMENTS = [
    "",
    "[]",
    "[null]",
    "[1]",
    "[[]]",
    "{}",
    "<html>",
    "[{}",
    "[{}] []",
    "[{}]]",
]
REACTION_TEXTS = [
    "{like=3, love=1}",
    "{like=3, love=1}",
    "{love:1,like = 3}",
    "{like=1, like=+2, Like=-5}",
    "{like=x, like=2}",
    "{like=2.5, sad=99999999999, wow=1, haha=1e3, love=-2.5E-1}",
    "{bad, like=2, }",
    "{like=1:2}",
    "{like=null}",
    "{like=}",
    "{{care=2}}",
    "{=4}",
    "like=7",
    "{}",
    "NULL",
    None,
]
TAG_TEXTS = [
    "[a, b]",
    "a ,\tb",
    "[a,]",
    "[[a], null]",
    "[ ]",
    "[\t]",
    "[NULL]",
    "",
    "NULL",
    None,
]

_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 6, 12),
    datetime(2024, 1, 28, 12),
    datetime(2024, 3, 10, 1, 59, 59, 500000),
    datetime(2024, 3, 10, 1, 59, 59, 500000),
    datetime(2024, 4, 30, 23, 30),
    datetime(2024, 5, 6),
]


def _random_list(rng: Random, make_item, max_length: int) -> list | None:
    return (
        None
        if rng.random() < 0.12
        else [make_item() for _ in range(rng.randint(0, max_length))]
    )


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.08:
        return None
    minutes = rng.choice([0, 0, 1, 29, 30, 30, 60, 60, 90, 120, 151])
    return rng.choice(_BASE_TIMESTAMPS) + timedelta(
        0, minutes * 60, rng.choice([0, 0, 0, 1, -1])
    )


def _random_comment(rng: Random) -> dict | None:
    fields = {"comment": TEXTS, "user_id": USER_IDS, "timestamp": TIMESTAMP_STRINGS}
    return (
        None if rng.random() < 0.05 else {k: rng.choice(v) for k, v in fields.items()}
    )


def _generate_records(rng: Random, count: int) -> list[dict]:
    comment_lists = [
        _random_list(rng, lambda: _random_comment(rng), 5) for _ in range(20)
    ]
    base_posts = [
        {
            "post_id": rng.choice(POST_IDS + ["new1", "new2", "new3", "new4"] * 3),
            "post_text": rng.choice(TEXTS),
            "location": rng.choice(LABELS),
            "shares": rng.choice([0, 4, -2, None]),
            "timestamp": rng.choice(TIMESTAMP_STRINGS),
            "tags": _random_list(rng, lambda: rng.choice(LABELS), 4),
        }
        for _ in range(25)
    ]

    def make_post() -> dict | None:
        index = rng.randrange(len(base_posts))
        comments = comment_lists[(index + rng.randrange(3)) % len(comment_lists)]
        post = {
            **base_posts[index],
            "reactions": rng.choice(REACTIONS),
            "comments": comments,
        }
        return rng.choices([post, None, {}], [18, 1, 1])[0]

    return [
        {
            "user_id": rng.choice(USER_IDS + ["fresh1", "fresh2"]),
            "username": rng.choice(["kit", "kit", "kit", "Kit", None]),
            "name": "Kit Example",
            "gender": rng.choice(["other"] * 5 + [None]),
            "email": "kit@example.invalid",
            "age": rng.choice(AGES + ["30", " 30"] * 5),
            "date_created": rng.choice(TIMESTAMP_STRINGS + TIMESTAMP_STRINGS[:3] * 8),
            "posts": _random_list(rng, make_post, 6),
        }
        for _ in range(count)
    ]


def _generate_feed_tables(rng: Random) -> dict[str, list[dict]]:
    payloads = CORRUPT_LINES + [
        json.dumps(record) for record in _generate_records(rng, 20)
    ]
    lines = [
        {
            "line_id": line_id,
            "exported_at": rng.choice(EXPORT_TIMES),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]
    documents = MALFORMED_DOCUMENTS + [f"[{{}}, {line}]" for line in CORRUPT_LINES[3:]]
    documents += [
        json.dumps(
            _generate_records(rng, 4), indent=i % 2 or None, ensure_ascii=i % 3 == 0
        )
        for i in range(12)
    ]
    return {
        "user_records": [
            {"record_id": record_id, "exported_at": rng.choice(EXPORT_TIMES), **record}
            for record_id, record in enumerate(_generate_records(rng, 150))
        ],
        "export_lines": lines + rng.choices(lines, k=15),
        "export_files": [
            {
                "file_id": file_id,
                "object_name": rng.choice(
                    ["a.json", "A.json", "../b", *map(str, range(30))]
                ),
                "uploaded_at": rng.choice(EXPORT_TIMES[:2]),
                "content": content,
            }
            for file_id, content in enumerate(documents)
        ],
    }


def _generate_legacy_posts(rng: Random) -> list[dict]:
    def make_comments_text() -> str | None:
        comments = [_random_comment(rng) or {} for _ in range(rng.randint(0, 3))]
        entries = [
            ", ".join(
                f"{name}={'null' if value is None else value}"
                for name, value in comment.items()
            )
            for comment in comments
        ]
        text = "[" + ", ".join("{" + entry + "}" for entry in entries) + "]"
        return rng.choice([text, text, text, text[:-9], "NULL", None])

    serialized_comments = [make_comments_text() for _ in range(20)]
    base_posts = [
        {
            "user_id": rng.choice(USER_IDS),
            "date_created": rng.choice(TIMESTAMP_STRINGS),
            "post_id": rng.choice(POST_IDS),
            "post_timestamp": rng.choice(TIMESTAMP_STRINGS),
            "no_post_shares": rng.choice(AGES),
            "post_tags": tags,
        }
        for tags in TAG_TEXTS * 2
    ]
    return [
        {
            "row_id": row_id,
            **base_posts[row_id % 20],
            "post_reaction": rng.choice(REACTION_TEXTS),
            "post_comments": serialized_comments[(row_id + rng.randrange(3)) % 20],
        }
        for row_id in range(160)
    ]


def _generate_warehouse_tables(rng: Random) -> dict[str, list[dict]]:
    post_ids = POST_IDS + [f"q{i}" for i in range(50)]

    def make_user() -> dict:
        return {
            "user_id": rng.choice(USER_IDS[3:] + ["idle1", "idle2", "idle3"]),
            "username": rng.choice(LABELS + [None] * 20),
            "gender": rng.choice(LABELS),
            "email": rng.choice(LABELS + [None] * 20),
            "age": rng.choice([-1, 0, 17, 18, 24, 25, 34, 35, 49, 50, 120, 121, None]),
        }

    def make_post() -> dict:
        return {
            "post_id": rng.choice(post_ids),
            "post_text": rng.choice(TEXTS),
            "post_location": rng.choice(LABELS),
            "post_tags": _random_list(rng, lambda: rng.choice(LABELS), 8),
        }

    def make_comment() -> dict:
        post_id = rng.choice(POST_IDS * 3 + post_ids)
        user_id = rng.choice(USER_IDS)
        timestamp = _random_timestamp(rng)
        key_parts = [
            part
            for part in (user_id, post_id, str(timestamp or "null"))
            if part is not None
        ]
        return {
            "post_id": post_id,
            "comment_text": rng.choice(TEXTS),
            "user_id": user_id,
            "comment_timestamp": timestamp,
            "comment_id": sha256("||".join(key_parts).encode()).hexdigest(),
        }

    def make_engagement() -> dict:
        scale = rng.choice([0, 1, 1, 1, 1, 40])
        return {
            "post_id": rng.choice(
                [post_id for post_id in post_ids if post_id is not None]
            ),
            "user_id": rng.choice(USER_IDS[:-1] + ["u1"] * 6),
            "post_timestamp": _random_timestamp(rng),
            "user_created_date": _random_timestamp(rng),
            **{
                name: scale * rng.choice([0, 0, 1, 2, 3, 9, 9, -1])
                for name in COUNT_COLUMNS
            },
        }

    def make_calendar_row() -> dict:
        timestamp = rng.choice([*_BASE_TIMESTAMPS[:5], None])
        if timestamp is None:
            return {}
        return dict(
            datetime=timestamp,
            date=timestamp.date(),
            year=timestamp.year,
            month=timestamp.month,
        )

    def generate_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    return {
        "wh_user": generate_with_duplicates(make_user, 22),
        "wh_post": generate_with_duplicates(make_post, 90),
        "wh_comment": generate_with_duplicates(make_comment, 600),
        "wh_calendar": generate_with_duplicates(make_calendar_row, 10),
        "wh_engagement": generate_with_duplicates(make_engagement, 110),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    return {
        **_generate_feed_tables(rng),
        "legacy_posts": _generate_legacy_posts(rng),
        **_generate_warehouse_tables(rng),
    }
