"""Deduplicated warehouse views for reports, with one row per post, user or comment.

Insert-only loads leave duplicate rows and multiple versions of a key, so a direct join would fan
out. These views define in one place how each key's versions are resolved. Spark prunes the columns
that a report does not use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_label
from activitymart.functions.counts import fact_engagement, fact_reactions
from activitymart.operators.joins import lookup_join

# Natural key of a comment. The comment text is not part of the key.
COMMENT_KEY_COLUMNS = ("post_id", "user_id", "comment_timestamp")


def summarize_posts(facts: DataFrame) -> DataFrame:
    """Return the minimum author ID, earliest timestamp and maximum counts for each post."""
    return facts.groupBy("post_id").agg(
        F.min("user_id").alias("author_id"),
        F.min("post_timestamp").alias("posted_at"),
        F.max(fact_engagement()).alias("engagement"),
        F.max(fact_reactions()).alias("reactions"),
        F.max("no_post_shares").alias("shares"),
    )


def get_timestamped_posts(facts: DataFrame, *columns: str) -> DataFrame:
    """Select ``post_id``, ``posted_at`` and ``columns`` from ``summarize_posts``.

    Posts without a timestamp are dropped.
    """
    return (
        summarize_posts(facts)
        .select("post_id", "posted_at", *columns)
        .dropna(subset="posted_at")
    )


def get_post_texts(posts: DataFrame) -> DataFrame:
    """Return the lexicographically smallest text for each post that has text."""
    with_text = posts.dropna(subset=["post_id", "post_text"])
    return with_text.groupBy("post_id").agg(F.min("post_text").alias("post_text"))


def explode_tags(posts: DataFrame, *columns: str) -> DataFrame:
    """Explode ``post_tags`` into one row per non-blank ``tag``, trimmed and lowercased."""
    exploded = posts.select(*columns, F.explode("post_tags").alias("tag"))
    return exploded.filter(F.trim("tag") != "").withColumn("tag", to_label("tag"))


def post_tags(posts: DataFrame) -> DataFrame:
    """Return the distinct (post, tag) pairs across all versions of each post."""
    return explode_tags(posts.dropna(subset="post_id"), "post_id").distinct()


def get_user_attributes(users: DataFrame) -> DataFrame:
    """Return the minimum username and gender and the maximum valid age for each user."""
    valid_users = users.dropna(subset="user_id")
    return valid_users.groupBy("user_id").agg(
        F.min("username").alias("username"),
        F.min(to_label("gender")).alias("gender"),
        F.max(F.when(valid_users.age.between(0, 120), valid_users.age)).alias("age"),
    )


def deduplicate_comments(comments: DataFrame, *required_columns: str) -> DataFrame:
    """Return distinct comment keys, dropping rows with a null in any of ``required_columns``."""
    return (
        comments.select(*COMMENT_KEY_COLUMNS).dropna(subset=required_columns).distinct()
    )


def join_post_authors(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the post's ``author_id`` to comments, dropping those on posts not in the fact table."""
    return lookup_join(
        comments, summarize_posts(facts).select("post_id", "author_id"), ["post_id"]
    )


def get_activity_events(facts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``active_at`` for every post and comment where both are non-null."""
    post_events = facts.select("user_id", F.col("post_timestamp").alias("active_at"))
    comment_events = comments.select(
        "user_id", F.col("comment_timestamp").alias("active_at")
    )
    return post_events.unionByName(comment_events).dropna()
