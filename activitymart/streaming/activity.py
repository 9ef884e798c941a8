"""Event-time streaming views of comments and tags.

These queries set no watermark, so late rows are never dropped and update the stored results. The
trade-off is state that grows with the number of distinct rows seen. That state uses the full
comment key, which spreads a viral post across all partitions and avoids skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activitymart.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    hour_start,
    time_bucket,
    whole_units,
)
from activitymart.operators.sessions import assign_session_numbers, aggregate_time_slots
from activitymart.plans.flatten import unnest_posts
from activitymart.reports.views import (
    COMMENT_KEY_COLUMNS,
    deduplicate_comments,
    explode_tags,
)
from activitymart.schema import TIMESTAMP_NTZ, LONG, TEXT, struct
from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.scratch import materialized
from activitymart.streaming.feeds import replay
from activitymart.streaming.runner import (
    RunningStream,
    StreamSettings,
    append_to_table,
    start,
    upsert_into_table,
)

_THREAD_SCHEMA = struct(
    post_id=TEXT, started_at=TIMESTAMP_NTZ, ended_at=TIMESTAMP_NTZ, comments=LONG
)


def count_hourly_comments(
    comments: DataFrame, settings: StreamSettings
) -> RunningStream:
    """Upsert distinct comment counts per post and clock hour into ``hourly``."""
    hourly_counts = (
        deduplicate_comments(comments, "post_id", "comment_timestamp")
        .groupBy("post_id", hour_start("comment_timestamp").alias("hour_start"))
        .agg(
            F.count("*").alias("comments"),
            F.min("comment_timestamp").alias("first_at"),
            F.max("comment_timestamp").alias("last_at"),
        )
    )
    return upsert_into_table(
        hourly_counts, settings, "hourly", ["post_id", "hour_start"]
    )


def count_tags_in_windows(
    records: DataFrame, settings: StreamSettings, days: int = 7
) -> RunningStream:
    """Upsert post counts per tag into ``tag_counts``, over ``days``-day windows sliding daily."""
    posts = unnest_posts(records, "post_id", "post_timestamp", "post_tags")
    dated_posts = posts.withColumn("date", F.to_date("post_timestamp")).dropna(
        subset=["post_id", "date"]
    )
    counts = (
        explode_tags(dated_posts, "post_id", "date")
        .distinct()
        .selectExpr("tag", "date", f"explode(sequence(0, {days - 1})) as days_in")
        .groupBy(F.date_sub("date", "days_in").alias("window_start"), "tag")
        .agg(F.count("*").alias("uses"))
        .select(
            "window_start",
            F.date_add("window_start", days).alias("window_end"),
            "tag",
            "uses",
        )
    )
    return upsert_into_table(counts, settings, "tag_counts", ["window_start", "tag"])


def match_early_comments(
    facts: DataFrame,
    comments: DataFrame,
    settings: StreamSettings,
    within: timedelta = HOUR,
) -> RunningStream:
    """Append comments made at most ``within`` after their post to ``early_comments``.

    Either side of the stream-stream join may arrive first. The join key is the post ID and a time
    bucket, and each post is replicated into the two buckets it can match. Joining on the post ID
    alone would skew a viral post's state into one partition.
    """
    post_bucket = time_bucket("post_timestamp", within)
    bucketed_posts = (
        facts.selectExpr("post_id", "user_id as author_id", "post_timestamp")
        .dropna()
        .distinct()
        .withColumn("slot", F.explode(F.array(post_bucket, post_bucket + 1)))
    )
    bucketed_comments = deduplicate_comments(comments, *COMMENT_KEY_COLUMNS).withColumn(
        "slot", time_bucket("comment_timestamp", within)
    )
    delay = F.col("comment_timestamp") - F.col("post_timestamp")
    matches = (
        bucketed_posts.join(bucketed_comments, ["post_id", "slot"])
        .filter(delay.between(F.lit(timedelta()), F.lit(within)))
        .select(
            "post_id",
            "author_id",
            "post_timestamp",
            F.col("user_id").alias("commenter_id"),
            "comment_timestamp",
            whole_units(delay, SECOND).alias("delay_seconds"),
        )
    )
    return append_to_table(matches, settings, "early_comments")


def track_threads(
    comments: DataFrame, settings: StreamSettings, gap: timedelta = 30 * MINUTE
) -> RunningStream:
    """Sessionize each post's comments into ``threads``, splitting on inactivity over ``gap``.

    Each micro-batch's new comments are merged with the existing threads of their posts. If a thread
    gets an earlier start or is merged into another, its old row is deleted in the same write.
    """
    spark = comments.sparkSession
    key = ["post_id", "started_at"]
    threads = KeyedTable(spark, settings.path("threads"), _THREAD_SCHEMA, key)
    thread_window = Window.partitionBy("post_id", "run")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with materialized(
            aggregate_time_slots(batch_df, "post_id", "comment_timestamp", gap), spark
        ) as slots:
            existing = threads.read(matching=slots.select("post_id")).withColumn(
                "new", F.lit(False)
            )
            incoming = slots.selectExpr(
                *key, "ended_at", "events as comments", "true as new"
            )
            merged = assign_session_numbers(
                existing.unionByName(incoming), "post_id", gap
            ).select(
                *key,
                "new",
                F.max("ended_at").over(thread_window).alias("ended_at"),
                F.sum("comments").over(thread_window).alias("comments"),
                F.max("new").over(thread_window).alias("changed"),
                (F.col("started_at") > F.min("started_at").over(thread_window)).alias(
                    "absorbed"
                ),
            )
            changes = (
                merged.filter("changed and not (new and absorbed)")
                .drop("new")
                .distinct()
            )
            threads.upsert(changes, batch, delete=F.col("absorbed"))

    distinct_comments = deduplicate_comments(comments, "post_id", "comment_timestamp")
    return start(distinct_comments, settings, threads, process_batch)


def stream_hourly_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per post and hour from a replayed stream with duplicate and late rows."""
    return replay(spark, folder, count_hourly_comments, "wh_comment")


def stream_sliding_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ``user_records`` and count posts per tag in seven-day windows that slide by a day."""
    return replay(spark, folder, count_tags_in_windows, "user_records")


def stream_early_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments made in each post's first hour, using a stream-stream join."""
    return replay(spark, folder, match_early_comments, "wh_engagement", "wh_comment")


def stream_comment_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay comments and sessionize them into threads per post. Late rows can merge threads."""
    return replay(spark, folder, track_threads, "wh_comment")
