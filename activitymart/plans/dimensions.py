"""The user, post, comment and calendar dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_instant
from activitymart.functions.keys import comment_id
from activitymart.operators.ranking import latest_per_key
from activitymart.plans.flatten import (
    RECORD_ORDER,
    profiles,
    unnest_comments,
    unnest_posts,
)
from activitymart.schema import POST, USER

# Calendar dimension columns and their SQL expressions. Weekdays run from 1 (Sunday) to 7.
_CALENDAR_PARTS = {
    "date": "date",
    "year": "year(date)",
    "month": "month(date)",
    "day": "day(date)",
    "weekday": "dayofweek(date)",
    "month_name": "date_format(date, 'MMMM')",
    "quarter": "quarter(date)",
    "hour": "hour(datetime)",
    "minute": "minute(datetime)",
}


def user_dim(records: DataFrame) -> DataFrame:
    """Return all distinct profiles. A user whose profile changed has multiple rows."""
    return profiles(records).distinct()


def latest_user_dim(records: DataFrame) -> DataFrame:
    """Return the profile from each user's latest record."""
    profile_versions = profiles(records, *RECORD_ORDER).dropna(subset="user_id")
    return latest_per_key(profile_versions, ["user_id"], RECORD_ORDER).select(
        USER.columns
    )


def post_dim(records: DataFrame, *origin: str) -> DataFrame:
    """Return exported posts with any non-null column, keeping duplicates. Needs no shuffle.

    ``origin`` lists lineage columns to prepend, such as ``record_id`` and ``post_number``.
    """
    return unnest_posts(records, *origin, *POST.columns).dropna(
        "all", subset=POST.columns
    )


def _with_comment_id(comments: DataFrame) -> DataFrame:
    timestamp = to_instant("entry.timestamp").alias("comment_timestamp")
    parsed = comments.select("*", "entry.user_id", timestamp)
    surrogate_key = comment_id(parsed.user_id, parsed.post_id, parsed.comment_timestamp)
    return parsed.withColumn("comment_id", surrogate_key).drop("entry")


def comment_rows(comments: DataFrame) -> DataFrame:
    """Convert each ``entry`` struct and its ``post_id`` into a comment dimension row."""
    return _with_comment_id(comments.withColumn("comment_text", F.col("entry.comment")))


def comment_dim(records: DataFrame) -> DataFrame:
    """Return all exported comments with surrogate keys, keeping duplicates. Needs no shuffle."""
    return comment_rows(unnest_comments(records))


def extract_comment_keys(records: DataFrame) -> DataFrame:
    """Return ``comment_dim`` without the comment text, which ``records`` may omit."""
    return _with_comment_id(unnest_comments(records))


def get_distinct_timestamps(facts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the distinct post, signup and comment timestamps as ``datetime``, including null."""
    fact_times = facts.selectExpr(
        "explode(array(post_timestamp, user_created_date)) as datetime"
    )
    return fact_times.unionByName(
        comments.selectExpr("comment_timestamp as datetime")
    ).distinct()


def build_calendar_rows(timestamps: DataFrame) -> DataFrame:
    """Derive the calendar dimension columns from each ``datetime``."""
    columns = [
        f"{expression} as {name}" for name, expression in _CALENDAR_PARTS.items()
    ]
    return timestamps.withColumn("date", F.to_date("datetime")).selectExpr(
        "datetime", *columns
    )


def calendar_dim(facts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per distinct fact or comment timestamp, and an all-null row if any is null."""
    return build_calendar_rows(get_distinct_timestamps(facts, comments))
