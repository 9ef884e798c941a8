"""Factories for small export records with overridable fields. All names and texts are synthetic."""

from datetime import datetime

from pyspark.sql import DataFrame

from tests.support import create_df

SIGNED_UP_AT = datetime(2023, 1, 2)
POSTED_AT = datetime(2024, 7, 1, 10)
COMMENTED_AT = datetime(2024, 7, 1, 11, 30)
# A valid JSON value with trailing text, as seen when the start of a record is truncated.
MALFORMED_JSON = (
    '{"post_id":"p1"},{"post_id":"p2"}]}',
    '{"user_id":"a"},null]} junk',
    '[{"user_id":"a"}],[]]} junk',
)


def make_comment(**overrides) -> dict:
    return {
        "comment": "nice",
        "user_id": "u2",
        "timestamp": COMMENTED_AT.isoformat(),
        **overrides,
    }


def make_post(**overrides) -> dict:
    defaults = {
        "post_id": "p1",
        "post_text": "hello",
        "location": "harbour",
        "shares": 2,
        "timestamp": POSTED_AT.isoformat(),
        "tags": ["tea", "rain"],
        "reactions": {"like": 3},
        "comments": [make_comment()],
    }
    return defaults | overrides


def make_record(*posts: dict | None, **overrides) -> dict:
    defaults = {
        "user_id": "u1",
        "username": "kit",
        "name": "Kit Example",
        "gender": "other",
        "email": "kit@example.invalid",
        "age": "30",
        "date_created": SIGNED_UP_AT.isoformat(),
        "posts": list(posts),
    }
    return defaults | overrides


def create_records_df(spark, *rows: dict) -> DataFrame:
    """Create a typed ``user_records`` DataFrame, assigning record IDs in input order."""
    records = [
        {"record_id": record_id, "exported_at": datetime(2024, 7, 2), **row}
        for record_id, row in enumerate(rows)
    ]
    return create_df(spark, "user_records", records)
