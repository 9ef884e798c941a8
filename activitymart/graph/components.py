"""Connected components of users linked by comments and accounts linked by emails or usernames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_label
from activitymart.graph.contraction import (
    add_reverse_edges,
    contract,
    resolve_final_groups,
)
from activitymart.graph.interactions import audiences
from activitymart.operators.joins import lookup_join
from activitymart.session import add_package_to_worker_path
from activitymart.sources.scratch import IterationTable, materialize
from activitymart.sources.tables import read_table, read_tables

# Spark config key for the edge count at or below which a single task finishes the contraction.
EDGES_PER_TASK = "spark.activitymart.linksPerTask"
_DEFAULT_EDGES_PER_TASK = 100_000


def find_component_roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """Map each of ``count`` nodes of an in-memory graph to the smallest index in its component."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes = pa.concat_arrays(pa.concat_batches(batches).columns).dictionary_encode()
        roots = find_component_roots(
            *nodes.indices.to_numpy().reshape(2, -1), len(nodes.dictionary)
        )
        yield pa.record_batch(
            {"node": nodes.dictionary, "group": nodes.dictionary.take(roots)}
        )


def _merge_with_best_neighbour(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to the highest-ranked node among itself and its neighbours.

    High-degree nodes rank first, so a hub absorbs all its neighbours in one iteration. Ties are
    broken by a hash reseeded at each level, which shortens a chain by a constant factor regardless
    of id order (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    rank = F.struct(
        F.floor(F.log2(F.count("*"))), F.xxhash64(F.lit(level), "other"), "other"
    )
    ranks = edges.groupBy("other").agg(rank.alias("rank"))
    neighbours = lookup_join(edges, ranks, ["other"]).select("node", "rank")
    candidates = neighbours.unionByName(ranks.withColumnRenamed("other", "node"))
    return candidates.groupBy("node").agg(F.max("rank")["other"].alias("group"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's smallest node (``group``) and size (``members``).

    The graph is contracted iteratively. The number of iterations is logarithmic in the graph size,
    even for long chains, and each one runs on a smaller graph. Overhead would dominate the final
    iterations, so a single task finishes the merge once few enough edges remain.
    """
    conf = edges.sparkSession.conf
    edges_per_task = int(conf.get(EDGES_PER_TASK, str(_DEFAULT_EDGES_PER_TASK)))
    edge_table, mappings = IterationTable(), []
    edges, metrics = edge_table.replace(add_reverse_edges(edges).distinct())
    while metrics["rows"] > edges_per_task:
        mappings.append(materialize(_merge_with_best_neighbour(edges, len(mappings))))
        contracted_edges = (
            contract(edges, mappings[-1]).filter("node <> other").distinct()
        )
        edges, metrics = edge_table.replace(contracted_edges)
    add_package_to_worker_path()
    last = edges.coalesce(1).mapInArrow(
        _merge_components, edges.toDF("node", "group").schema
    )
    return resolve_final_groups([*mappings, last])


def group_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or usernames.

    Accounts sharing a value are linked only to the smallest ``user_id`` among them rather than
    pairwise, so a value shared by a million accounts produces only a million edges.
    """
    accounts = users.dropna(subset="user_id")
    fields = ["email", "username"]
    identifiers = (
        accounts.select("user_id", *(to_label(field).alias(field) for field in fields))
        .unpivot("user_id", fields, "field", "value")
        .dropna(subset="value")
    )
    min_user_ids = identifiers.groupBy("field", "value").agg(
        F.min("user_id").alias("other")
    )
    edges = lookup_join(identifiers, min_user_ids, ["field", "value"]).filter(
        "user_id <> other"
    )
    groups = connected_components(edges.selectExpr("user_id as node", "other"))
    return (
        accounts.selectExpr("user_id as node")
        .distinct()
        .join(groups, "node", "left")
        .selectExpr(
            "node as user_id",
            "ifnull(`group`, node) as group_id",
            "ifnull(members, 1) as group_accounts",
        )
    )


def interaction_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group users connected by comments to reveal rings isolated from the main component."""
    edges = audiences(*read_tables(spark, folder, "wh_comment", "wh_engagement"))
    components = connected_components(edges.toDF("node", "other"))
    return components.toDF("user_id", "component_id", "component_users")


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts in the user table that are linked by shared emails or usernames."""
    return group_linked_accounts(read_table(spark, folder, "wh_user"))
