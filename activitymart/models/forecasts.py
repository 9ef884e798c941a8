"""Forecast reaction counts for new posts and whether they will be widely shared."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.models.features import (
    DEFAULT_CUTOFF,
    distinct_words,
    feature_vector,
    is_before,
    with_label_effects,
)
from activitymart.operators.joins import lookup_join
from activitymart.reports.views import (
    COMMENT_KEY_COLUMNS,
    post_tags,
    get_post_texts,
    get_timestamped_posts,
)
from activitymart.sources.scratch import materialize, materialize_with_metrics
from activitymart.sources.tables import read_tables


def _split_train_test(posts: DataFrame, cutoff: date) -> tuple[DataFrame, float, bool]:
    """Return posts with a ``training`` flag, the mean training label, and whether labels vary."""
    training_label = F.when(F.col("training"), F.col("label"))
    flagged_posts, metrics = materialize_with_metrics(
        posts.withColumn("training", is_before("posted_at", cutoff)),
        mean=F.zeroifnull(F.avg(training_label)),
        spread=F.zeroifnull(F.max(training_label) - F.min(training_label)),
    )
    return flagged_posts, metrics["mean"], metrics["spread"] > 0


def _author_and_time_features(posts: DataFrame) -> dict[str, DataFrame]:
    return {
        "author": posts.select("post_id", "author_id"),
        "hour": posts.select("post_id", F.hour("posted_at").cast("string")),
        "weekday": posts.select("post_id", F.dayofweek("posted_at").cast("string")),
    }


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: list[Column],
) -> Column:
    """Fit on the training examples and return the model's linear score as a column expression."""
    training = examples.filter("training").withColumn(
        "features", feature_vector(features)
    )
    model = estimator.fit(training)
    terms = (
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    )
    return sum(terms, F.lit(model.intercept))


def forecast_reactions(
    facts: DataFrame, post_rows: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return ``actual`` and ``predicted`` ln(1 + reactions) for posts on or after ``cutoff``.

    Fits a linear regression on earlier posts, using target-encoded author, time, tags and words.
    """
    label = F.log1p(F.greatest("reactions", F.lit(0)))
    labelled = get_timestamped_posts(facts, "author_id", "reactions").withColumn(
        "label", label
    )
    posts, mean_label, has_label_variance = _split_train_test(labelled, cutoff)
    predicted = F.lit(mean_label)
    if has_label_variance:
        words = get_post_texts(post_rows).select(
            "post_id", F.explode(distinct_words("post_text"))
        )
        categorical_features = {
            **_author_and_time_features(posts),
            "tags": post_tags(post_rows),
            "words": words,
        }
        posts = materialize(with_label_effects(posts, categorical_features, mean_label))
        estimator = LinearRegression(regParam=0.01, solver="normal")
        predicted = _fit_linear(
            estimator, posts, [posts[name] for name in categorical_features]
        )
    return posts.filter("not training").select(
        "post_id", posts.label.alias("actual"), predicted.alias("predicted")
    )


def _with_first_hour_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    first_hour_counts = (
        lookup_join(comments.select(*COMMENT_KEY_COLUMNS), posts, ["post_id"])
        .filter("comment_timestamp between posted_at and posted_at + interval 1 hour")
        .select(*COMMENT_KEY_COLUMNS)
        .distinct()
        .groupBy("post_id")
        .agg(F.count("*").alias("early_comments"))
    )
    return posts.join(first_hour_counts, "post_id", "left").fillna(
        {"early_comments": 0}
    )


def forecast_sharing(
    facts: DataFrame,
    comments: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    min_shares: int = 10,
) -> DataFrame:
    """Predict the ``probability`` that each post on or after ``cutoff`` reaches ``min_shares``.

    Fits a logistic regression on the features available one hour after posting: author, time and
    first-hour comment count.
    """
    labelled = _with_first_hour_comments(
        get_timestamped_posts(facts, "author_id", "shares"), comments
    ).withColumn("label", (F.col("shares") >= min_shares).cast("double"))
    posts, mean_label, has_label_variance = _split_train_test(labelled, cutoff)
    probability = F.lit(mean_label)
    if has_label_variance:
        categorical_features = _author_and_time_features(posts)
        posts = materialize(with_label_effects(posts, categorical_features, mean_label))
        features = [
            F.log1p("early_comments"),
            *(posts[name] for name in categorical_features),
        ]
        log_odds = _fit_linear(
            LogisticRegression(regParam=0.01, tol=1e-4), posts, features
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return posts.filter("not training").select(
        "post_id",
        "early_comments",
        (posts.label == 1).alias("widely_shared"),
        probability.alias("probability"),
    )


def predict_post_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the reactions of newer posts from their author, time, tags and text."""
    return forecast_reactions(*read_tables(spark, folder, "wh_engagement", "wh_post"))


def predict_widely_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast, an hour after posting, whether each newer post will get ten shares or more."""
    return forecast_sharing(*read_tables(spark, folder, "wh_engagement", "wh_comment"))
