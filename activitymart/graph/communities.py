"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.graph.contraction import (
    add_reverse_edges,
    contract,
    resolve_final_groups,
)
from activitymart.graph.interactions import PAIR_COLUMNS, comment_edges
from activitymart.operators.joins import lookup_join, repeated_lookups
from activitymart.sources.scratch import IterationTable, materialize_with_metrics
from activitymart.sources.tables import read_tables

# Nodes move simultaneously, so neighbours could swap communities indefinitely. Each sweep therefore
# allows moves in one direction only: to higher-strength communities, then lower, then higher again.
_SWEEPS = (">=", "<=", ">=")


@dataclass(frozen=True)
class _Level:
    """One Louvain level: a graph whose nodes are the current communities, and its modularity."""

    links: DataFrame
    nodes: DataFrame
    total_strength: int
    modularity: float


def _build_level(edges: DataFrame, edge_table: IterationTable) -> _Level:
    edges, _ = edge_table.replace(
        edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )
    nodes, metrics = materialize_with_metrics(
        edges.groupBy("node").agg(
            F.sum("weight").alias("strength"),
            F.expr("sum(if(node = other, weight, 0))").alias("inside"),
        ),
        total=F.zeroifnull(F.sum("strength")),
        inside=F.zeroifnull(F.sum("inside")),
        squares=F.zeroifnull(F.sum(F.pow("strength", 2))),
    )
    total = max(metrics["total"], 1)
    return _Level(
        edges, nodes, total, metrics["inside"] / total - metrics["squares"] / total**2
    )


def _reassign_nodes(level: _Level) -> DataFrame:
    """Move nodes from singletons to the neighbouring community with the highest modularity gain."""
    strength_without_node = "group_strength - if(`group` = own.`group`, strength, 0)"
    gain = F.expr(
        f"weight - double(strength) * ({strength_without_node}) / {level.total_strength}"
    )
    ranking_key = F.struct(gain, F.expr("`group` = own.`group`"), "group")

    assignments = level.nodes.selectExpr("node", "strength", "node as `group`")
    node_state = assignments.withColumn("group_strength", F.col("strength"))
    assignment_table = IterationTable()
    node_state_table = IterationTable()
    with repeated_lookups(level.links.filter("node <> other"), ["other"]) as join_edges:
        for sweep, direction in enumerate(_SWEEPS):
            if sweep:
                group_strengths = assignments.groupBy("group").agg(
                    F.sum("strength").alias("group_strength")
                )
                node_state, _ = node_state_table.replace(
                    lookup_join(assignments, group_strengths, ["group"])
                )
            candidate_cols = ("node", "group", "group_strength")
            neighbours = join_edges(
                node_state.select(*candidate_cols).withColumnRenamed("node", "other")
            )
            candidates = (
                neighbours.select(*candidate_cols, "weight")
                .unionByName(
                    node_state.select(*candidate_cols, F.lit(0).alias("weight"))
                )
                .groupBy(*candidate_cols)
                .agg(F.sum("weight").alias("weight"))
            )
            current_groups = node_state.selectExpr(
                "node", "strength", "struct(group_strength, `group`) as own"
            )
            assignments, _ = assignment_table.replace(
                lookup_join(
                    candidates, current_groups, ["node"], skewed_like=level.links
                )
                .filter(f"struct(group_strength, `group`) {direction} own")
                .groupBy("node", "strength")
                .agg(F.max(ranking_key)["group"].alias("group"))
            )
    return assignments.select("node", "group")


def find_initial_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``group`` after the first Louvain pass, before contraction."""
    return _reassign_nodes(_build_level(add_reverse_edges(edges), IterationTable()))


def find_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Detect communities and return each ``node`` with its ``strength`` and ``group``.

    ``edges`` must have the columns ``node``, ``other`` and an integer ``weight``.

    Communities are repeatedly formed and contracted into single nodes until modularity improves by
    no more than ``min_gain``. Nodes only join adjacent communities, so no community spans multiple
    connected components. The result is deterministic, with ties broken by ID.
    """
    edge_table = IterationTable()
    level_assignments = []
    base_level = level = _build_level(add_reverse_edges(edges), edge_table)
    while True:
        assignments = _reassign_nodes(level)
        next_level = _build_level(contract(level.links, assignments), edge_table)
        gain = next_level.modularity - level.modularity
        if gain > 0 or not level_assignments:
            level_assignments.append(assignments)
        if gain <= min_gain:
            break
        level = next_level
    return base_level.nodes.join(
        resolve_final_groups(level_assignments), "node"
    ).select("node", "strength", "group")


def user_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly comment on each other's posts."""
    edges = comment_edges(*read_tables(spark, folder, "wh_comment", "wh_engagement"))
    weighted_edges = edges.select(*PAIR_COLUMNS, "comments").toDF(
        "node", "other", "weight"
    )
    return find_communities(weighted_edges).toDF("user_id", "strength", "community_id")
