"""Tag reports: engagement, co-occurrence and trends."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activitymart.functions.times import week_start
from activitymart.operators.itemsets import find_frequent_itemsets
from activitymart.operators.joins import lookup_join
from activitymart.operators.overlap import find_top_neighbors
from activitymart.operators.ranking import top_per_key
from activitymart.reports.views import (
    summarize_posts,
    post_tags,
    explode_tags,
    get_timestamped_posts,
)
from activitymart.sources.scratch import materialize
from activitymart.sources.tables import read_table, read_tables


def _count_tagged_posts(posts: DataFrame) -> DataFrame:
    """Return a single-row DataFrame counting the distinct posts with a non-blank tag."""
    has_tag = F.exists("post_tags", lambda tag: F.trim(tag) != "")
    return posts.filter(has_tag).select(F.count_distinct("post_id"))


def engagement_by_tag(posts: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the post count, engagement metrics and top post for each tag.

    Engagement metrics and the top post cover only posts with engagement in the fact table.
    """
    post_engagement = summarize_posts(facts).select("post_id", "engagement")
    post_tags = explode_tags(posts.dropna(subset="post_id"), "post_id")
    sort_key = F.when(
        F.isnotnull("engagement"), F.struct(-F.col("engagement"), "post_id")
    )
    return (
        lookup_join(post_tags, post_engagement, ["post_id"], "left")
        .distinct()
        .groupBy("tag")
        .agg(
            F.count("*").alias("posts"),
            F.count("engagement").alias("measured_posts"),
            F.zeroifnull(F.sum("engagement")).alias("total_engagement"),
            F.avg("engagement").alias("mean_engagement"),
            F.min_by("post_id", sort_key).alias("best_post_id"),
        )
    )


def find_cooccurring_tags(
    posts: DataFrame, count: int = 5, min_posts: int = 2
) -> DataFrame:
    """Return each tag's most frequently co-occurring tags, with confidence and lift."""
    neighbors = find_top_neighbors(
        post_tags(posts).toDF("group", "item"), count, min_posts
    )
    confidence = F.col("shared") / F.col("size")
    related_tag_support = F.col("partner_size") / _count_tagged_posts(posts).scalar()
    return neighbors.select(
        F.col("item").alias("tag"),
        "place",
        F.col("partner").alias("related_tag"),
        F.col("shared").alias("posts_together"),
        confidence.alias("confidence"),
        (confidence / related_tag_support).alias("lift"),
    )


def find_trending_tags(
    posts: DataFrame, facts: DataFrame, count: int = 10
) -> DataFrame:
    """Return each week's top tags by week-over-week increase in post count."""
    post_weeks = get_timestamped_posts(facts).select(
        "post_id", week_start("posted_at").alias("week_start")
    )
    weekly_tags = lookup_join(
        explode_tags(posts, "post_id"), post_weeks, ["post_id"]
    ).distinct()
    # Each window partition has one row per week, regardless of how many posts use the tag.
    prior_week = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        weekly_tags.groupBy("tag", "week_start")
        .agg(F.count("*").alias("posts"))
        .withColumn("previous_posts", F.zeroifnull(F.sum("posts").over(prior_week)))
        .withColumn("rise", F.expr("posts - previous_posts"))
        .filter("rise > 0")
    )
    top_tags = top_per_key(
        trending, ["week_start"], [F.desc("rise"), F.desc("posts"), "tag"], count
    )
    return top_tags.select(
        "week_start", "place", "tag", "posts", "previous_posts", "rise"
    )


def find_frequent_tag_sets(
    posts: DataFrame,
    min_support: Fraction = Fraction(1, 500),
    min_posts: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return tag sets that meet both ``min_posts`` and ``min_support`` among tagged posts."""
    (tagged_post_count,) = _count_tagged_posts(posts).first()
    min_count = max(min_posts, math.ceil(tagged_post_count * min_support))
    basket_items = materialize(post_tags(posts).toDF("basket", "item"))
    return find_frequent_itemsets(basket_items, min_count, max_size).select(
        F.col("items").alias("tags"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("posts"),
        (F.col("baskets") / tagged_post_count).alias("support"),
    )


def tag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report post counts and engagement for each tag."""
    return engagement_by_tag(*read_tables(spark, folder, "wh_post", "wh_engagement"))


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top five co-occurring tags for each tag."""
    return find_cooccurring_tags(read_table(spark, folder, "wh_post"))


def weekly_trending_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten trending tags for each week."""
    return find_trending_tags(*read_tables(spark, folder, "wh_post", "wh_engagement"))


def frequent_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Report sets of two to four tags that frequently co-occur on a post."""
    return find_frequent_tag_sets(read_table(spark, folder, "wh_post"))
