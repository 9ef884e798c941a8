"""Build star schema tables from the legacy feed, in which every value is a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_instant, to_whole_number
from activitymart.functions.keys import digest
from activitymart.functions.legacy_text import (
    count_comments,
    parse_comments,
    parse_reactions,
    parse_tags,
    nullify_missing,
    nullify_missing_elements,
)
from activitymart.plans.dimensions import comment_rows
from activitymart.plans.fact import merge_exports
from activitymart.plans.transform import publish, write_star_schema
from activitymart.schema import COMMENT, ENGAGEMENT, POST, StarTable
from activitymart.sources.scratch import scratch_folder
from activitymart.sources.tables import read_table


def parse_legacy_posts(posts: DataFrame) -> DataFrame:
    """The post dimension's rows. The feed's rows for users without posts give none."""
    has_tags = nullify_missing("post_tags").isNotNull()
    return posts.select(
        "post_id",
        nullify_missing("post_text").alias("post_text"),
        nullify_missing("post_location").alias("post_location"),
        F.when(has_tags, nullify_missing_elements(parse_tags("post_tags"))).alias(
            "post_tags"
        ),
    ).dropna("all")


def parse_legacy_comments(posts: DataFrame) -> DataFrame:
    """Parse the feed into comment dimension rows with their source row id and 1-based position."""
    entry = F.posexplode(parse_comments("post_comments")).alias("position", "entry")
    entries = posts.select("row_id", "post_id", entry)
    return comment_rows(
        entries.selectExpr(
            "row_id", "position + 1 as comment_number", "post_id", "entry"
        )
    )


def build_legacy_fact(posts: DataFrame, keep_unengaged: bool = False) -> DataFrame:
    """Build the engagement fact table using the same rules as for typed records.

    Tags, comments and reactions are compared as raw strings, without normalization.
    """
    exports = posts.dropna(subset=["post_id", "user_id"]).select(
        "post_id",
        "user_id",
        to_instant("post_timestamp").alias("post_timestamp"),
        to_instant("date_created").alias("user_created_date"),
        to_whole_number("no_post_shares", "long").alias("no_post_shares"),
        F.col("post_tags").alias("tags_key"),
        F.size(parse_tags("post_tags")).alias("tags_count"),
        digest("post_comments").alias("comments_key"),
        count_comments("post_comments").alias("comments_count"),
        F.col("post_reaction").alias("reactions_key"),
        parse_reactions("post_reaction").alias("reactions"),
    )
    if not keep_unengaged:
        exports = exports.filter("comments_count is not null and size(reactions) > 0")
    return merge_exports(exports)


def transform_legacy_feed(
    posts: DataFrame,
    output: str,
    files: int | None = None,
    keep_unengaged: bool = False,
    fail_on_violation: bool = False,
) -> dict[StarTable, DataFrame]:
    """Build and write the star schema from the legacy feed, as ``transform`` does for records.

    The feed contains no profiles, so no user dimension is written.
    """
    tables = {
        POST: parse_legacy_posts(posts),
        COMMENT: parse_legacy_comments(posts).select(COMMENT.columns),
        ENGAGEMENT: build_legacy_fact(posts, keep_unengaged),
    }
    return write_star_schema(tables, output, files, fail_on_violation)


def parse_legacy_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the reactions in ``legacy_posts`` into one row per source row and reaction kind."""
    reaction = F.explode(parse_reactions("post_reaction")).alias(
        "kind", "reaction_count"
    )
    reactions = read_table(spark, folder, "legacy_posts").select(
        "row_id", "post_id", reaction
    )
    return reactions.select("row_id", "kind", "post_id", "reaction_count")


def legacy_comment_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the comment dimension from ``legacy_posts``, preserving delimiters in comment text."""
    return parse_legacy_comments(read_table(spark, folder, "legacy_posts"))


def legacy_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed tag array and tag count for each row of ``legacy_posts``."""
    posts = read_table(spark, folder, "legacy_posts")
    parsed_tags = posts.select(
        "row_id", "post_id", parse_tags("post_tags").alias("tags")
    )
    return parsed_tags.withColumn("tags_count", F.size("tags"))


def legacy_engagement_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, validate and read back the engagement fact table for ``legacy_posts``."""
    fact = build_legacy_fact(read_table(spark, folder, "legacy_posts"))
    return publish(fact, ENGAGEMENT, scratch_folder(spark, "tables"))
