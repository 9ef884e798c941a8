"""Segment authors by the distribution of reactions to their posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.models.clustering import tightest_clustering
from activitymart.models.features import feature_vector
from activitymart.schema import REACTION_KINDS, reaction_column
from activitymart.sources.scratch import materialize_with_metrics
from activitymart.sources.tables import read_table

_SHARE_COLUMNS = [f"{kind}_share" for kind in REACTION_KINDS]


def reaction_shares(facts: DataFrame) -> DataFrame:
    """Return each author's total reactions and the share of each reaction kind.

    Negative counts are clamped to 0, and authors with no reactions are excluded.
    """
    totals = (
        F.sum(F.greatest(reaction_column(kind), F.lit(0))).alias(kind)
        for kind in REACTION_KINDS
    )
    share_exprs = (
        f"`{kind}` / reactions as {column}"
        for kind, column in zip(REACTION_KINDS, _SHARE_COLUMNS)
    )
    return (
        facts.groupBy("user_id")
        .agg(*totals)
        .withColumn("reactions", sum(map(F.col, REACTION_KINDS)))
        .filter("reactions > 0")
        .selectExpr("user_id", "reactions", *share_exprs)
    )


def author_segments(
    facts: DataFrame, num_segments: int = 4, num_starts: int = 4
) -> DataFrame:
    """Return ``reaction_shares`` with a k-means ``segment``, weighting all authors equally."""
    authors, metrics = materialize_with_metrics(reaction_shares(facts))
    if metrics["rows"] == 0:
        return authors.withColumn("segment", F.lit(0))
    features = authors.withColumn("features", feature_vector(_SHARE_COLUMNS))
    model = tightest_clustering(
        features, num_starts, k=num_segments, predictionCol="segment"
    )
    return model.transform(features).drop("features")


def segment_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster authors into four segments by the distribution of reactions to their posts."""
    return author_segments(read_table(spark, folder, "wh_engagement"))
