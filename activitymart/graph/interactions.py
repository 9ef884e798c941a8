"""Commenter-to-author edges and audience overlap between authors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activitymart.operators.overlap import find_top_neighbors
from activitymart.reports.views import COMMENT_KEY_COLUMNS, join_post_authors
from activitymart.sources.tables import read_tables

PAIR_COLUMNS = ("commenter_id", "author_id")


def interactions(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Return comments whose commenter and author are non-null and differ, keeping duplicates."""
    with_authors = join_post_authors(comments.select(*COMMENT_KEY_COLUMNS), facts)
    return with_authors.filter("user_id <> author_id").withColumnRenamed(
        "user_id", "commenter_id"
    )


def audiences(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the distinct (``commenter_id``, ``author_id``) pairs."""
    return interactions(comments, facts).select(*PAIR_COLUMNS).distinct()


def comment_edges(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Return distinct comment and post counts and the time range of each commenter-author pair."""
    pairs = interactions(comments, facts).distinct().groupBy(*PAIR_COLUMNS)
    return pairs.agg(
        F.count("*").alias("comments"),
        F.count_distinct("post_id").alias("posts"),
        F.min("comment_timestamp").alias("first_at"),
        F.max("comment_timestamp").alias("last_at"),
    )


def with_reverse_comment_count(edges: DataFrame) -> DataFrame:
    """Add the reverse edge's comment count. A window of at most two rows avoids a self-join."""
    pair_window = Window.partitionBy(F.least(*PAIR_COLUMNS), F.greatest(*PAIR_COLUMNS))
    return edges.withColumn(
        "comments_back", F.sum("comments").over(pair_window) - edges.comments
    )


def find_similar_authors(
    comments: DataFrame, facts: DataFrame, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each author's top ``count`` matches by Jaccard similarity of their commenter sets."""
    memberships = audiences(comments, facts).toDF("group", "item")
    return find_top_neighbors(
        memberships, count, min_shared, by_similarity=True
    ).selectExpr(
        "item as author_id",
        "place",
        "partner as other_author_id",
        "shared as shared_commenters",
        "similarity",
    )


def interaction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return commenter-to-author edges with comment counts in both directions."""
    comments, facts = read_tables(spark, folder, "wh_comment", "wh_engagement")
    return with_reverse_comment_count(comment_edges(comments, facts))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each author, return the five authors with the most similar set of commenters."""
    return find_similar_authors(
        *read_tables(spark, folder, "wh_comment", "wh_engagement")
    )
