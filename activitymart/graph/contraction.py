"""Graph contraction: merge nodes into groups and resolve each node's final group.

Edges have the columns ``node`` and ``other``. A mapping assigns each ``node`` to a ``group``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.operators.joins import lookup_join
from activitymart.sources.scratch import materialize


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, scanning the input only once."""
    endpoints = F.expr(
        "inline(array(struct(node, other), struct(other as node, node as other)))"
    )
    return edges.select(endpoints, *edges.drop("node", "other").columns)


def contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their groups."""
    contracted = edges
    for endpoint in ("node", "other"):
        groups = mapping.select(F.col("node").alias(endpoint), "group")
        joined = lookup_join(contracted, groups, [endpoint], skewed_like=edges)
        contracted = joined.drop(endpoint).withColumnRenamed("group", endpoint)
    return contracted


def resolve_final_groups(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the mappings to find each node's final ``group``, labelled by its smallest member.

    Each mapping's nodes are the groups of the previous one; groups it omits are left unchanged.
    ``members`` is the final group's size. Composing in reverse keeps all but the last join small.
    """
    resolved = None
    for level, mapping in reversed(list(enumerate(mappings))):
        # A later mapping can reuse a group id, so the level is part of the key.
        root = F.struct(F.lit(level).alias("level"), "group")
        if resolved is not None:
            mapping = lookup_join(
                mapping, resolved.withColumnRenamed("node", "group"), ["group"], "left"
            )
            root = F.coalesce("end", root)
        resolved = materialize(mapping.select("node", root.alias("end")))
    groups = resolved.groupBy("end").agg(
        F.min("node").alias("group"), F.count("*").alias("members")
    )
    return lookup_join(resolved, groups, ["end"]).select("node", "group", "members")
