"""Build the engagement fact table: counts of shares, reactions by kind, comments and tags per post."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.functions.counts import list_length, reaction_count
from activitymart.functions.keys import digest
from activitymart.operators.ranking import latest_per_key
from activitymart.plans.flatten import POST_ORDER, unnest_posts
from activitymart.schema import ENGAGEMENT, REACTION_KINDS, reaction_column

# Conditions that exclude a post from the fact table, keyed by reason in reporting order.
MISSING_KEY_CONDITIONS = {
    "no_post_id": "post_id is null",
    "no_user_id": "user_id is null",
}
UNENGAGED_CONDITIONS = {
    "no_reactions": "post_reaction is null or size(post_reaction) = 0",
    "no_comments": "post_comments is null",
}

_POST_KEY_COLUMNS = ("post_id", "user_id", "post_timestamp", "user_created_date")
_POST_PAYLOAD_COLUMNS = (
    "no_post_shares",
    "post_tags",
    "post_reaction",
    "post_comments",
)


def select_fact_posts(
    records: DataFrame, *columns: str, keep_unengaged: bool = False
) -> DataFrame:
    """Return the exported posts eligible for the fact table, including duplicates."""
    exclusions = (
        MISSING_KEY_CONDITIONS
        if keep_unengaged
        else MISSING_KEY_CONDITIONS | UNENGAGED_CONDITIONS
    )
    posts = unnest_posts(
        records,
        "post_id",
        "user_id",
        "post_timestamp",
        "date_created",
        *_POST_PAYLOAD_COLUMNS,
        *columns,
    )
    eligible_posts = posts.filter(f"not ({' or '.join(exclusions.values())})")
    return eligible_posts.withColumnRenamed("date_created", "user_created_date")


def merge_exports(
    exports: DataFrame, kinds: Sequence[str] = REACTION_KINDS
) -> DataFrame:
    """Deduplicate and aggregate the exports of each post into fact rows.

    An export may be a duplicate, or contain only some of the reactions or one page of comments:

    1. Drop exact duplicates.
    2. Sum reaction counts across exports that differ only in reactions.
    3. Sum comment counts across the resulting rows that differ only in comments.

    ``exports`` contains the post's ids, timestamps and shares, the ``reactions`` map,
    ``tags_count``, ``comments_count``, and the content comparison keys ``tags_key``,
    ``comments_key`` and ``reactions_key``. Each step uses map-side aggregation and shuffles on all
    of its grouping keys. A single shuffle by post id would cover all three steps, but would cause
    skew by sending every copy of a viral post to one task.
    """
    count_columns = [reaction_column(kind) for kind in kinds]
    group_keys = [*_POST_KEY_COLUMNS, "no_post_shares", "tags_key", "tags_count"]
    comment_page_keys = [*group_keys, "comments_key", "comments_count"]
    count_exprs = [
        reaction_count("reactions", kind).alias(reaction_column(kind)) for kind in kinds
    ]
    merged = (
        exports.select(*comment_page_keys, "reactions_key", *count_exprs)
        .distinct()
        .groupBy(*comment_page_keys)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .groupBy(*group_keys, *count_columns)
        .agg(F.sum("comments_count").alias("comments_count"))
    )
    measures = ["no_post_shares", *count_columns, "comments_count", "tags_count"]
    return merged.select(
        *_POST_KEY_COLUMNS,
        *(F.zeroifnull(measure).alias(measure) for measure in measures),
    )


def engagement_fact(
    records: DataFrame,
    keep_unengaged: bool = False,
    kinds: Sequence[str] = REACTION_KINDS,
) -> DataFrame:
    """Build fact rows from all exported posts; see ``merge_exports`` for duplicate handling.

    Posts with no reactions or a null comment array are excluded unless ``keep_unengaged`` is set.
    Comment arrays are compared by hash to avoid shuffling comment text.
    """
    exports = select_fact_posts(records, keep_unengaged=keep_unengaged).select(
        *_POST_KEY_COLUMNS,
        "no_post_shares",
        F.col("post_tags").alias("tags_key"),
        F.array_size("post_tags").alias("tags_count"),
        digest(F.to_json("post_comments")).alias("comments_key"),
        F.array_size("post_comments").alias("comments_count"),
        F.sort_array(F.map_entries("post_reaction")).alias("reactions_key"),
        F.col("post_reaction").alias("reactions"),
    )
    return merge_exports(exports, kinds)


def latest_fact(records: DataFrame) -> DataFrame:
    """Build one fact row per post, using only its latest export."""
    versions = select_fact_posts(records, *POST_ORDER, keep_unengaged=True).select(
        *_POST_KEY_COLUMNS,
        *POST_ORDER,
        F.zeroifnull("no_post_shares").alias("no_post_shares"),
        *(
            F.zeroifnull(reaction_count("post_reaction", kind)).alias(
                reaction_column(kind)
            )
            for kind in REACTION_KINDS
        ),
        list_length("post_comments").cast("long").alias("comments_count"),
        list_length("post_tags").alias("tags_count"),
    )
    return latest_per_key(versions, ["post_id"], POST_ORDER).select(ENGAGEMENT.columns)


def reaction_fact(records: DataFrame) -> DataFrame:
    """Build one row per post and reaction kind from the post's latest export.

    Kinds come from the data, so this includes those with no column in the engagement fact table.
    """
    posts = unnest_posts(records, "post_id", "user_id", "post_reaction", *POST_ORDER)
    latest_posts = latest_per_key(
        posts.dropna(subset=["post_id", "user_id"]), ["post_id"], POST_ORDER
    )
    reaction = F.explode("post_reaction").alias("kind", "reaction_count")
    return latest_posts.select("post_id", "user_id", "exported_at", reaction).fillna(
        0, "reaction_count"
    )
