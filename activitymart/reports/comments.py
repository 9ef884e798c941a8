"""Comment timing reports: first replies, sessions and peak hours."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.times import HOUR, MINUTE, SECOND, time_bucket, whole_units
from activitymart.operators.joins import lookup_join
from activitymart.operators.ordered import scan_in_order
from activitymart.operators.sessions import assign_session_numbers, aggregate_time_slots
from activitymart.reports.views import (
    COMMENT_KEY_COLUMNS,
    deduplicate_comments,
    get_timestamped_posts,
)
from activitymart.sources.scratch import materialize
from activitymart.sources.tables import read_table, read_tables


def find_first_replies(facts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each post's first comment by another user at or after posting, and its delay."""
    posts = materialize(get_timestamped_posts(facts, "author_id"))
    first_replies = (
        lookup_join(comments.select(*COMMENT_KEY_COLUMNS), posts, ["post_id"])
        .filter("user_id <> author_id and comment_timestamp >= posted_at")
        .groupBy("post_id")
        .agg(F.min(F.struct("comment_timestamp", "user_id")).alias("first"))
    )
    replied_at = F.col("first.comment_timestamp")
    return posts.join(first_replies, "post_id", "left").select(
        "post_id",
        "author_id",
        "posted_at",
        replied_at.alias("first_comment_at"),
        F.col("first.user_id").alias("first_commenter_id"),
        whole_units(replied_at - F.col("posted_at"), SECOND).alias("delay_seconds"),
    )


def sessionize_comments(comments: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each user's comments into sessions, numbered chronologically.

    A new session starts after a period of inactivity longer than ``gap``.
    """
    events = deduplicate_comments(comments, "user_id", "comment_timestamp")
    slots = assign_session_numbers(
        aggregate_time_slots(events, "user_id", "comment_timestamp", gap),
        "user_id",
        gap,
    )
    return (
        events.withColumn("slot", time_bucket("comment_timestamp", gap))
        .join(slots.select("user_id", "slot", "run"), ["user_id", "slot"])
        .groupBy("user_id", F.col("run").cast("int").alias("session_number"))
        .agg(
            F.min("comment_timestamp").alias("started_at"),
            F.max("comment_timestamp").alias("ended_at"),
            F.count("*").alias("comments"),
            F.count_distinct("post_id").alias("posts"),
        )
    )


def find_peak_windows(comments: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Return the comment count and start time of each post's peak sliding window.

    Windows start at a comment's timestamp and last for ``duration``. Ties go to the earliest one.

    Each comment adds +1 at ``duration`` before its timestamp and -1 at its timestamp. A running
    total of these deltas counts every window in linear time, whereas a range frame would take
    quadratic time on a viral post and run in a single task.
    """
    event_time = F.col("comment_timestamp")
    entry_delta = F.struct(
        (event_time - F.lit(duration)).alias("start"), F.lit(1).alias("change")
    )
    exit_delta = F.struct(event_time.alias("start"), F.lit(-1).alias("change"))
    deltas = (
        deduplicate_comments(comments, "post_id", "comment_timestamp")
        .select("post_id", F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("post_id", "start")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") < 0).alias("written"),
        )
    )
    window_counts = scan_in_order(
        deltas,
        ["post_id"],
        ["start"],
        time_bucket("start", MINUTE),
        totals={"inside": "change"},
    )
    return (
        window_counts.filter("written > 0")
        .groupBy("post_id")
        .agg(
            F.sum("written").alias("comments"),
            F.max("inside").alias("peak_comments"),
            F.min_by("start", F.struct(-F.col("inside"), "start")).alias("peak_start"),
        )
    )


def first_comment_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay between each post and its first comment by another user."""
    return find_first_replies(
        *read_tables(spark, folder, "wh_engagement", "wh_comment")
    )


def comment_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's comments with a 30-minute inactivity timeout."""
    return sessionize_comments(read_table(spark, folder, "wh_comment"))


def post_peak_comment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the 60-minute window with the most comments for each post."""
    return find_peak_windows(read_table(spark, folder, "wh_comment"))
