"""Connected components of similar nodes within groups of any size, without materializing all pairs.

Pairs are only compared inside a tile, a bounded subset of a group processed by a single task. Each
tile emits at most one edge per node.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitymart.graph.components import connected_components, find_component_roots
from activitymart.operators.joins import shuffle_partitions
from activitymart.operators.ranking import top_per_key
from activitymart.session import add_package_to_worker_path
from activitymart.sources.scratch import materialize, materialize_with_metrics

_BLOCKS_PER_MEMBER = 3


@dataclass(frozen=True)
class Comparison:
    """The data and callbacks used to compare nodes.

    ``payloads`` has one row per ``node``. ``alike`` takes two tables of such rows and returns a
    boolean matrix marking which rows of the first match which rows of the second.

    The other two fields are only optimizations. ``centrality`` has a ``node`` and a ``weight``,
    which should be highest for nodes with many matches. ``prospects`` filters a table of nodes to
    those that may match another, with ``can_lead`` true for at least one node of any such pair.
    """

    payloads: DataFrame
    alike: Callable[[pa.Table, pa.Table], np.ndarray]
    centrality: DataFrame
    prospects: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Tiling:
    """Target node counts and payload size for one side of a tile. Does not affect results."""

    first_nodes: int = 128
    second_nodes: int = 512
    payload_bytes: int = 2**21

    def blocks(self, max_nodes: int, nodes: Column, size: Column) -> Column:
        """Return the block count for ``nodes`` nodes whose payloads total ``size`` bytes."""
        return F.least(
            F.ceil(F.greatest(nodes / max_nodes, size / self.payload_bytes)), nodes
        )


def spanning_edges(nodes: np.ndarray, neighbours: np.ndarray) -> pa.Table:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, neighbours]), return_inverse=True
    )
    roots = node_ids[find_component_roots(*endpoints.reshape(2, -1), len(node_ids))]
    return pa.table(
        {"node": node_ids[roots != node_ids], "other": roots[roots != node_ids]}
    )


def _link_tiles(placed: DataFrame, comparison: Comparison) -> DataFrame:
    """Compare each ``block`` with its ``partner`` block and return the edges between labels."""
    is_match = comparison.alike

    def link_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        rows, columns = np.nonzero(is_match(left, right))
        return spanning_edges(
            left["label"].to_numpy()[rows], right["label"].to_numpy()[columns]
        )

    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tiled = placed.select(
        "node",
        "label",
        F.struct("group", low.alias("low"), high.alias("high")).alias("tile"),
        (F.col("block") == low).alias("is_left"),
        (F.col("block") == high).alias("is_right"),
    )
    return (
        tiled.join(comparison.payloads, "node")
        .repartition(shuffle_partitions(placed), "tile")
        .groupBy("tile")
        .applyInArrow(link_tile, "node long, other long")
    )


def _assign_block(members: DataFrame, block: Column) -> DataFrame:
    block_columns = {"label": F.col("node"), "block": block, "partner": block}
    return members.withColumns(block_columns).select("group", "node", *block_columns)


def _initial_block_count(tiling: Tiling) -> Column:
    return tiling.blocks(tiling.first_nodes, F.count("*"), F.sum("bytes")).alias(
        "blocks"
    )


def _assign_random_blocks(
    members: DataFrame, centrality: DataFrame, tiling: Tiling
) -> DataFrame:
    """Assign each member of the large groups to a few random blocks within those groups.

    The blocks overlap, which connects a cluster of similar nodes however many groups it spans.
    Each group is hash-partitioned twice in case the cluster spans only one. The group's most
    central member is added to every block, which connects copies that match their original but
    not each other.
    """
    replicas = members.withColumn("deal", F.explode(F.lit([0, 1])))
    replicas = replicas.select(
        F.xxhash64("group", "deal").alias("group"), "node", "bytes"
    )
    sampled = top_per_key(
        replicas, ["node"], [F.xxhash64("node", "group")], _BLOCKS_PER_MEMBER
    )
    sampled = materialize(sampled.join(centrality, "node", "left"))
    centre = F.max(F.struct("weight", "node"))["node"].alias("centre")
    layout = materialize(
        sampled.groupBy("group").agg(_initial_block_count(tiling), centre)
    )

    assigned = _assign_block(
        sampled.join(layout, "group"), F.pmod(F.xxhash64("group", "node"), "blocks")
    )
    centres = layout.selectExpr(
        "`group`", "centre as node", "explode(sequence(0L, blocks - 1)) at"
    )
    return assigned.union(_assign_block(centres, F.col("at")))


def _plan_outlier_blocks(labelled: DataFrame, tiling: Tiling) -> DataFrame:
    """Return the ``main`` label and block counts by member kind for each group with outliers."""
    kinds = {
        "main": F.lit(True),
        "leading": F.col("can_lead"),
        "following": ~F.col("can_lead"),
    }
    measures = {"nodes": F.lit(1), "bytes": F.col("bytes")}
    totals = {
        f"{kind}_{name}": F.sum(F.when(is_of_kind, measure).otherwise(0))
        for kind, is_of_kind in kinds.items()
        for name, measure in measures.items()
    }
    label_stats = labelled.groupBy("group", "label").agg(
        *(totals[name].alias(name) for name in totals)
    )
    main = F.max(F.struct(*totals, "label"))

    def count_blocks(kind: str) -> Column:
        names = (f"{kind}_{name}" for name in measures)
        sizes = (
            main[name] if kind == "main" else F.sum(name) - main[name] for name in names
        )
        return tiling.blocks(tiling.second_nodes, *sizes).alias(f"{kind}_blocks")

    layout = label_stats.groupBy("group").agg(
        main["label"].alias("main"), *map(count_blocks, kinds)
    )
    return layout.filter("leading_blocks + following_blocks > 0")


def _compare_outliers_to_all(
    labelled: DataFrame, comparison: Comparison, tiling: Tiling
) -> DataFrame:
    """Pair blocks so that each group's outliers are compared with all of its members.

    Outliers are the nodes outside the group's largest component. If they fit in one block, this
    costs one extra tile per member. Otherwise, members with no possible match are filtered out
    first, and outliers with ``can_lead`` false are not compared with each other.
    """
    labelled = materialize(labelled).withColumn("can_lead", F.lit(True))
    layout, metrics = materialize_with_metrics(
        _plan_outlier_blocks(labelled, tiling),
        crowded=F.count_if(F.col("leading_blocks") > 1),
    )
    if metrics["crowded"]:
        unresolved = labelled.join(layout, "group", "left_semi").drop("can_lead")
        candidates = comparison.prospects(
            materialize(unresolved.select("node").distinct())
        )
        labelled = materialize(unresolved.join(candidates, "node"))
        layout = materialize(_plan_outlier_blocks(labelled, tiling))

    # Number blocks in the order following, leading, main, so each kind's partners are contiguous.
    start = F.lit(0).cast("long")
    first_leading = F.col("following_blocks")
    first_main = first_leading + F.col("leading_blocks")
    end = first_main + F.col("main_blocks")

    def choose_by_kind(following: Column, leading: Column, main: Column) -> Column:
        is_main = F.col("label") == F.col("main")
        return (
            F.when(is_main, main).when(F.col("can_lead"), leading).otherwise(following)
        )

    kind_start = choose_by_kind(start, first_leading, first_main)
    kind_blocks = choose_by_kind(first_leading, first_main, end) - kind_start
    partners = F.sequence(
        choose_by_kind(first_leading, start, start),
        choose_by_kind(end, end, first_main) - 1,
    )
    return (
        labelled.join(layout, "group")
        .withColumn("block", kind_start + F.pmod(F.xxhash64("node"), kind_blocks))
        .withColumn("partner", F.explode(partners))
    )


def _materialize_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).select("node", "group"))


def link_groups(
    members: DataFrame, comparison: Comparison, tiling: Tiling
) -> DataFrame:
    """Link matching members of each ``group`` and return the connected components across groups.

    ``members`` is a materialized table of ``group``, ``node`` and the payload size in ``bytes``.
    Each linked ``node`` is returned with its component's smallest node as ``group``.

    The result equals an all-pairs comparison within every group. A small group is a single tile.
    Large groups are first linked within random blocks, at linear cost. Already connected pairs can
    be skipped, so only members outside the largest component are then compared with the rest.
    """
    add_package_to_worker_path()
    large_groups, metrics = materialize_with_metrics(
        members.groupBy("group").agg(_initial_block_count(tiling)).filter("blocks > 1")
    )
    if not metrics["rows"]:
        return _materialize_components(
            _link_tiles(_assign_block(members, F.lit(0)), comparison)
        )

    small_members, large_members = (
        members.join(large_groups, "group", how) for how in ("left_anti", "left_semi")
    )
    random_blocks = _assign_random_blocks(large_members, comparison.centrality, tiling)
    components = _materialize_components(
        _link_tiles(
            _assign_block(small_members, F.lit(0)).union(random_blocks), comparison
        )
    )

    labelled = large_members.join(
        components.withColumnRenamed("group", "label"), "node", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    assignments = _compare_outliers_to_all(labelled, comparison, tiling)
    edges, metrics = materialize_with_metrics(_link_tiles(assignments, comparison))
    return (
        _materialize_components(edges.union(components))
        if metrics["rows"]
        else components
    )
