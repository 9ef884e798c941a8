"""Unsupervised bot detection: score accounts by their deviation from typical behaviour."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.times import MINUTE, time_bucket
from activitymart.operators.joins import lookup_join
from activitymart.reports.views import COMMENT_KEY_COLUMNS, summarize_posts
from activitymart.sources.scratch import materialize_with_metrics
from activitymart.sources.tables import read_tables

# Each signal is a fraction of an account's eligible comments, given as (numerator, denominator).
_SIGNALS = {
    "rapid_share": ("timed - minutes", "timed"),
    "repeat_share": ("with_text - texts", "with_text"),
    "scatter_share": ("authors", "attributed"),
}
# Pseudo-count that smooths each ratio towards the mean, so small samples don't look anomalous.
_PRIOR_COMMENTS = 10
_MIN_DEVIATION = 0.02


def compute_account_features(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each account's comments and their distinct minutes, texts and post authors."""
    authors = summarize_posts(facts).select("post_id", "author_id")
    text_hash = F.when(F.isnotnull("comment_text"), F.xxhash64("comment_text")).alias(
        "text"
    )
    user_comments = comments.dropna(subset="user_id").select(
        *COMMENT_KEY_COLUMNS, text_hash
    )
    return (
        lookup_join(user_comments, authors, ["post_id"], "left")
        .groupBy(*COMMENT_KEY_COLUMNS, "author_id")
        .agg(F.min("text").alias("text"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("comments"),
            F.count("comment_timestamp").alias("timed"),
            F.count_distinct(time_bucket("comment_timestamp", MINUTE)).alias("minutes"),
            F.count("text").alias("with_text"),
            F.count_distinct("text").alias("texts"),
            F.count("author_id").alias("attributed"),
            F.count_distinct("author_id").alias("authors"),
        )
    )


def automation_scores(
    comments: DataFrame, facts: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each account's three signals, its ``score`` and whether it reaches ``threshold``.

    The signals are the fractions of an account's comments that follow another in the same minute,
    repeat a text, or target a new author. Each signal is standardised using its median across all
    accounts and its spread up to the 90th percentile, both robust to outliers such as bots. The
    score is the mean of these robust z-scores.
    """
    mean_exprs = {
        name: F.zeroifnull(F.avg(F.expr(f"try_divide({numerator}, {denominator})")))
        for name, (numerator, denominator) in _SIGNALS.items()
    }
    features, means = materialize_with_metrics(
        compute_account_features(comments, facts), **mean_exprs
    )
    ratios = {
        name: (F.expr(numerator) + _PRIOR_COMMENTS * means[name])
        / (F.col(denominator) + _PRIOR_COMMENTS)
        for name, (numerator, denominator) in _SIGNALS.items()
    }
    signals = features.withColumns(ratios).select("user_id", "comments", *ratios)

    z_scores = []
    for name, quantiles in zip(
        ratios, signals.approxQuantile(list(ratios), [0.5, 0.9], 0.001)
    ):
        median, p90 = quantiles or (0.0, 0.0)
        stddev = max((p90 - median) / NormalDist().inv_cdf(0.9), _MIN_DEVIATION)
        z_scores.append((F.col(name) - median) / stddev)
    scored = signals.withColumn("score", sum(z_scores) / len(z_scores))
    return scored.withColumn("automated", scored.score >= threshold)


def flag_automated_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """Score and flag likely bots based on comment timing, repeated text and targeted authors."""
    return automation_scores(*read_tables(spark, folder, "wh_comment", "wh_engagement"))
