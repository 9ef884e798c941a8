"""Audience reach, computed by breadth-first search from authors to their commenters."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.graph.interactions import audiences
from activitymart.operators.joins import lookup_join, union_all
from activitymart.sources.scratch import materialize, materialize_with_metrics
from activitymart.sources.tables import read_tables

_HOPS_BETWEEN_PRUNING = 5


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and smallest predecessor of each node reachable from ``sources``.

    ``edges`` are directed from ``node`` to ``target``. The search runs until the frontier is empty.
    Edges into visited nodes are pruned every few hops, so late iterations scan a small table and
    query plans stay short at any depth.
    """
    frontier = materialize(
        sources.selectExpr("node", "0 as hops", "nullif(node, node) as via")
    )
    visited, recent_frontiers = [], [frontier]
    for hops in count(1):
        outgoing = lookup_join(edges, frontier.select("node"), ["node"], "left_semi")
        neighbours = (
            outgoing.groupBy("target")
            .agg(F.lit(hops), F.min("node"))
            .toDF(*frontier.columns)
        )
        frontier, metrics = materialize_with_metrics(
            neighbours.join(union_all(recent_frontiers), "node", "left_anti")
        )
        if metrics["rows"] == 0:
            return union_all(visited + recent_frontiers)
        recent_frontiers.append(frontier)
        if hops % _HOPS_BETWEEN_PRUNING == 0:
            visited.append(materialize(union_all(recent_frontiers)))
            visited_targets = visited[-1].selectExpr("node as target")
            edges = materialize(
                lookup_join(edges, visited_targets, ["target"], "left_anti")
            )
            recent_frontiers = [frontier.limit(0)]


def reach_from_top_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reachable user's distance in hops from the author with the most commenters."""
    pairs = audiences(*read_tables(spark, folder, "wh_comment", "wh_engagement"))
    edges = materialize(pairs.selectExpr("author_id as node", "commenter_id as target"))
    top_author = edges.groupBy("node").count().orderBy(F.desc("count"), "node").limit(1)
    return shortest_paths(edges, top_author).toDF("user_id", "hops", "via_user_id")
