"""Suggest tags for new posts based on word-tag co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.models.features import DEFAULT_CUTOFF, distinct_words, is_before
from activitymart.operators.joins import lookup_join
from activitymart.operators.ranking import top_per_key
from activitymart.reports.views import post_tags, get_post_texts, get_timestamped_posts
from activitymart.sources.scratch import materialize
from activitymart.sources.tables import read_tables

# A word is associated with a tag if at least this fraction of its posts have the tag.
_MIN_SHARE = 0.02
# Added to each word's post count to down-weight rare words.
_SMOOTHING = 5


def fit_word_weights(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each ``word`` and associated ``tag``.

    The weight is the squared fraction of the word's tagged posts that have the tag, so predictive
    words outweigh common ones. It is scaled to an integer to make sums order-independent.
    """
    words = F.explode(distinct_words("post_text")).alias("word")
    tagged_texts = texts.join(tags.select("post_id").distinct(), "post_id")
    doc_frequencies = (
        tagged_texts.select(words).groupBy("word").agg(F.count("*").alias("posts"))
    )
    tag_share = F.col("count") / (F.col("posts") + _SMOOTHING)
    cooccurrences = (
        lookup_join(tags, texts, ["post_id"])
        .select("tag", words)
        .groupBy("word", "tag")
    )
    return (
        lookup_join(
            materialize(cooccurrences.count()), materialize(doc_frequencies), ["word"]
        )
        .filter(tag_share >= _MIN_SHARE)
        .select(
            "word", "tag", F.ceil(tag_share * tag_share * 1_000_000).alias("weight")
        )
    )


def predict_tags(
    posts: DataFrame, facts: DataFrame, cutoff: date = DEFAULT_CUTOFF, count: int = 3
) -> DataFrame:
    """Predict ``count`` tags for each post on or after ``cutoff``, using only its text.

    Falls back to the most frequent tags when the text yields too few candidates.
    """
    texts = materialize(
        get_post_texts(posts).join(get_timestamped_posts(facts), "post_id")
    )
    training = texts.filter(is_before("posted_at", cutoff))
    new_posts = texts.filter(~is_before("posted_at", cutoff))
    tags = materialize(
        lookup_join(
            post_tags(posts), training.select("post_id"), ["post_id"], skewed_like=posts
        )
    )

    frequent_tags = (
        tags.groupBy("tag").count().orderBy(F.desc("count"), "tag").take(count)
    )
    least_frequent_first = F.lit([row["tag"] for row in reversed(frequent_tags)]).cast(
        "array<string>"
    )
    fallback = new_posts.select(
        "post_id", F.posexplode(least_frequent_first).alias("weight", "tag")
    )

    # The _MIN_SHARE threshold keeps each word's tag list short.
    by_word = fit_word_weights(training, tags).groupBy("word")
    model = materialize(
        by_word.agg(F.collect_list(F.struct("weight", "tag")).alias("tags"))
    )
    words = new_posts.select(
        "post_id", F.explode(distinct_words("post_text")).alias("word")
    )
    candidates = lookup_join(words, model, ["word"]).select("post_id", F.inline("tags"))
    scored = candidates.unionByName(fallback).groupBy("post_id", "tag").sum("weight")
    top_tags = top_per_key(scored, ["post_id"], [F.desc("sum(weight)"), "tag"], count)
    return top_tags.select("post_id", "place", "tag")


def suggest_post_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest three tags from each newer post's text, training on older tagged posts."""
    return predict_tags(*read_tables(spark, folder, "wh_post", "wh_engagement"))
