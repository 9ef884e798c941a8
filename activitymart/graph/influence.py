"""User influence scores, computed as weighted PageRank over commenter-to-author edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.graph.interactions import PAIR_COLUMNS, comment_edges
from activitymart.operators.joins import lookup_join, repeated_lookups, union_all
from activitymart.sources.scratch import (
    IterationTable,
    materialize,
    materialize_with_metrics,
)
from activitymart.sources.tables import read_tables


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and the ``in_degree`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. A score is the inflow from
    incoming edges plus a uniform base score, which covers teleportation and dangling nodes. Scores
    sum to 1, so the base score is derived from the total inflow, a metric collected during the
    write. Each iteration therefore needs only one join and one aggregation.
    """
    edges = materialize(edges)
    endpoints = [
        edges.selectExpr("source as node", "weight"),
        edges.selectExpr("target as node"),
    ]
    nodes, metrics = materialize_with_metrics(
        union_all(endpoints)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            F.count_if(F.isnull("weight")).alias("in_degree"),
        )
    )
    num_nodes = max(metrics["rows"], 1)
    out_edges = lookup_join(edges.withColumnRenamed("source", "node"), nodes, ["node"])
    transitions = materialize(
        out_edges.select(
            "node", "target", (damping * F.expr("weight / total")).alias("share")
        )
    )

    base_score = 1 / num_nodes
    inflow_table = IterationTable()
    inflows = nodes.selectExpr("node", "double(0) as inflow").limit(0)
    with repeated_lookups(transitions, ["node"], "left") as join_transitions:
        for _ in range(iterations):
            contribution = (F.zeroifnull("inflow") + base_score) * F.col("share")
            by_target = join_transitions(inflows).groupBy(F.col("target").alias("node"))
            inflows, metrics = inflow_table.replace(
                by_target.agg(F.sum(contribution).alias("inflow")),
                total=F.zeroifnull(F.sum("inflow")),
            )
            base_score = (1 - metrics["total"]) / num_nodes
    scored = nodes.join(inflows, "node", "left")
    return scored.select(
        "node", (F.zeroifnull("inflow") + base_score).alias("score"), "in_degree"
    )


def user_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the influence score and commenter count of each user in the comment graph."""
    edges = comment_edges(*read_tables(spark, folder, "wh_comment", "wh_engagement"))
    weighted_edges = edges.select(*PAIR_COLUMNS, "comments").toDF(
        "source", "target", "weight"
    )
    return page_rank(weighted_edges).toDF("user_id", "score", "commenters")
