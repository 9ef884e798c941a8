"""Exact top-k neighbor search: for each item, find the items that share the most groups with it.

A self-join on group is quadratic in group size, and one group may hold a third of all rows, so only
small groups are self-joined. Each item's large groups (hubs) are collected into an array instead
and accounted for in two ways:

- A pair found through a small group adds the intersection of its two hub arrays to its overlap. The
  score of an item's k-th best such neighbor is the threshold for all other candidates.
- Neighbors that share only hubs are searched for only where they can reach that threshold: for
  items with enough hubs, in their rarest hubs (prefix filtering), and once for all items with the
  same hub array. Each hub's search is split into tiles, and a tile returns only the top candidates
  per item rather than all pairs.

The result is exact: no group or qualifying neighbor is dropped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.operators.joins import lookup_join, shuffle_partitions, union_all
from activitymart.operators.ranking import top_per_key
from activitymart.session import add_package_to_worker_path
from activitymart.sources.scratch import materialize, materialize_with_metrics

_PAIR_COLUMNS = ("item", "size", "partner", "partner_size")


@dataclass(frozen=True)
class _Ranking:
    count: int
    min_shared: int
    by_similarity: bool

    @property
    def score(self) -> str:
        return "similarity" if self.by_similarity else "shared"

    def best(self, pairs: DataFrame, key: str = "item", spare: int = 0) -> DataFrame:
        scored = pairs.filter(F.col("shared") >= self.min_shared).withColumn(
            "similarity", F.expr("shared / (size + partner_size - shared)")
        )
        return top_per_key(
            scored, [key], [F.desc(self.score), "partner"], self.count + spare
        )


def _as_partner(items: DataFrame) -> DataFrame:
    renames = {"item": "partner", "size": "partner_size", "hubs": "partner_hubs"}
    return items.withColumnsRenamed(renames)


def _join_cooccurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.join(_as_partner(right), "group")
        .filter("item < partner")
        .select(*_PAIR_COLUMNS)
    )


def _count_symmetric_pairs(cooccurrences: DataFrame) -> DataFrame:
    pairs = cooccurrences.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))
    swapped = (
        F.col(source).alias(name)
        for source, name in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    )
    return pairs.select(
        F.inline(F.array(F.struct(*_PAIR_COLUMNS), F.struct(*swapped))), "shared"
    )


def _build_hub_matrix(items: pa.Table, hubs: np.ndarray) -> np.ndarray:
    hub_arrays = items["hubs"].combine_chunks()
    hub_ids = hub_arrays.flatten().to_numpy()
    row_idx = hub_arrays.value_parent_indices().to_numpy()
    mask = np.isin(hub_ids, hubs)
    matrix = np.zeros((len(items), len(hubs)), np.float32)
    matrix[row_idx[mask], np.searchsorted(hubs, hub_ids[mask])] = 1
    return matrix


def _top_candidates_in_tile(
    ranking: _Ranking, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return each query's top k + 1 candidates by shared hubs, allowing for one self-match."""
    candidates = candidates.sort_by("partner")
    hubs = np.intersect1d(
        *(side["hubs"].combine_chunks().flatten() for side in (queries, candidates))
    )
    overlap = np.zeros((len(queries), len(candidates)))
    for chunk in np.array_split(hubs, len(hubs) // 2048 + 1):
        overlap += (
            _build_hub_matrix(queries, chunk) @ _build_hub_matrix(candidates, chunk).T
        )
    size_sums = (
        queries["size"].to_numpy()[:, None] + candidates["partner_size"].to_numpy()
    )
    scores = (
        overlap / (size_sums - overlap) if ranking.by_similarity else overlap.copy()
    )
    scores[overlap < ranking.min_shared] = 0

    matches, query_idx = [], np.arange(len(queries))
    for _ in range(ranking.count + 1):
        best_idx = scores.argmax(axis=1)
        matches.append(
            np.stack([query_idx, best_idx])[:, scores[query_idx, best_idx] > 0]
        )
        scores[query_idx, best_idx] = 0
    query_idx, best_idx = np.concatenate(matches, axis=1)
    columns = {name: queries[name].take(query_idx) for name in ("seeker", "size")}
    columns |= {
        name: candidates[name].take(best_idx) for name in ("partner", "partner_size")
    }
    return pa.table(columns | {"shared": overlap[query_idx, best_idx].astype(np.int64)})


def _search_hub_tiles(
    queries: DataFrame, candidates: DataFrame, ranking: _Ranking, tile: int
) -> DataFrame:
    """Score queries against candidates in the same ``hub``, in tiles about ``tile`` by ``tile``."""

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("hub").agg(F.ceil(F.count("*") / tile).alias(name))

    def group_by_tile(
        rows: DataFrame, id_col: str, hash_axis: str, replication_axis: str
    ):
        replicated = rows.join(grid, "hub").select(
            *rows.drop("hub").columns,
            F.col("hub").alias("tile_hub"),
            F.pmod(F.xxhash64(id_col), hash_axis).alias(hash_axis),
            F.expr(f"explode(sequence(0L, {replication_axis} - 1))").alias(
                replication_axis
            ),
        )
        key = ("tile_hub", "down", "across")
        return replicated.repartition(shuffle_partitions(rows), *key).groupBy(*key)

    add_package_to_worker_path()
    grid = materialize(
        count_blocks(queries, "down").join(count_blocks(candidates, "across"), "hub")
    )
    partner_type = candidates.schema["partner"].dataType.simpleString()
    return (
        group_by_tile(queries, "seeker", "down", "across")
        .cogroup(group_by_tile(candidates, "partner", "across", "down"))
        .applyInArrow(
            lambda left, right: _top_candidates_in_tile(ranking, left, right),
            f"seeker binary, size long, partner {partner_type}, partner_size long, shared long",
        )
    )


def _find_hub_candidates(
    item_hubs: DataFrame, initial_top_k: DataFrame, ranking: _Ranking, tile: int
) -> DataFrame:
    """Return the pairs that could reach the top k on shared hubs alone, with their hub overlap."""
    thresholds = initial_top_k.filter(F.col("place") == ranking.count).select(
        "item", ranking.score
    )
    # A Jaccard similarity of s requires an overlap of at least s times the item's size.
    min_overlap = F.expr(
        "ceil(similarity * size - 1e-6)" if ranking.by_similarity else "shared"
    )
    query_items = materialize(
        item_hubs.join(thresholds, "item", "left")
        .withColumn("needed", F.greatest(min_overlap, F.lit(ranking.min_shared)))
        .filter("size(hubs) >= needed")
        .withColumn("seeker", F.unhex(F.md5(F.to_json(F.struct("size", "hubs")))))
    )
    # Prefix filter: a neighbor with the required overlap must be in one of the item's rarest hubs.
    prefix_hub = F.expr("explode(slice(hubs, 1, int(size(hubs) - needed + 1)))").alias(
        "hub"
    )
    queries = query_items.groupBy("seeker", "size", "hubs").agg(
        F.min("needed").alias("needed")
    )
    queries = queries.select("seeker", "size", "hubs", prefix_hub)

    # Among items with the same hub array, only the first k + 1 can be in any item's top k.
    tie_break = ["size", "item"] if ranking.by_similarity else ["item"]
    eligible = item_hubs.filter(F.size("hubs") >= ranking.min_shared)
    candidates = top_per_key(
        eligible, ["hubs"], tie_break, ranking.count + 1
    ).selectExpr(
        "item as partner", "size as partner_size", "hubs", "explode(hubs) as hub"
    )
    matches = _search_hub_tiles(queries, candidates, ranking, tile).distinct()
    top_matches = materialize(ranking.best(matches, "seeker", spare=1))
    pairs = query_items.select("item", "seeker").join(top_matches, "seeker")
    return pairs.filter("item <> partner").select(*_PAIR_COLUMNS, "shared")


def _rank_pairs_with_hubs(
    members: DataFrame, hubs: DataFrame, ranking: _Ranking, hub_size: int
) -> DataFrame:
    with_hub_id = materialize(members.join(hubs, "group", "left"))
    non_hub_rows, hub_rows = with_hub_id.filter("hub is null"), with_hub_id.filter(
        "hub is not null"
    )
    degree_flags = hub_rows.groupBy("item").agg(
        (F.count("*") > hub_size).alias("too_many")
    )
    hub_rows = materialize(hub_rows.join(materialize(degree_flags), "item"))
    item_hubs = materialize(
        hub_rows.filter("not too_many")
        .groupBy("item", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("members", "hub")))["hub"].alias(
                "hubs"
            )
        )
    )

    # Items with too many hubs to collect into an array are joined directly to those hubs' members.
    high_degree, low_degree = (
        hub_rows.filter(condition) for condition in ("too_many", "not too_many")
    )
    join_inputs = (
        (non_hub_rows, non_hub_rows),
        (high_degree, hub_rows),
        (low_degree, high_degree),
    )
    cooccurrences = union_all(_join_cooccurrences(*pair) for pair in join_inputs)
    hub_arrays = item_hubs.select("item", "hubs")
    hub_overlap = F.zeroifnull(F.array_size(F.array_intersect("hubs", "partner_hubs")))
    initial_top_k = materialize(
        ranking.best(
            _count_symmetric_pairs(cooccurrences)
            .join(hub_arrays, "item", "left")
            .join(_as_partner(hub_arrays), "partner", "left")
            .select(*_PAIR_COLUMNS, (F.col("shared") + hub_overlap).alias("shared"))
        )
    )
    # Pairs that also share a small group are undercounted here, so they cannot displace others.
    hub_pairs = _find_hub_candidates(
        item_hubs, initial_top_k, ranking, tile=4 * hub_size
    )
    combined = initial_top_k.select(hub_pairs.columns).union(hub_pairs)
    return ranking.best(
        combined.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))
    )


def find_top_neighbors(
    members: DataFrame,
    k: int,
    min_shared: int = 2,
    by_similarity: bool = False,
    hub_size: int = 256,
) -> DataFrame:
    """Return each item's top ``k`` neighbors among those sharing at least ``min_shared`` groups.

    ``members`` has one row per ``item`` and ``group``, both non-null. Neighbors are ranked by the
    number of ``shared`` groups or, with ``by_similarity``, by the Jaccard ``similarity`` of the two
    items' groups; ties go to the smaller ``partner``. ``size`` and ``partner_size`` are each item's
    group count. Groups with more than ``hub_size`` members are hubs; this only affects performance.
    """
    ranking = _Ranking(k, min_shared, by_similarity)
    members = materialize(members)
    # Hub IDs are nondeterministic, but stable once materialized.
    hubs, metrics = materialize_with_metrics(
        members.groupBy("group")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > hub_size)
        .withColumn("hub", F.monotonically_increasing_id())
    )
    sizes = members.groupBy("item").agg(F.count("*").alias("size"))
    members = lookup_join(members, sizes.filter(F.col("size") >= min_shared), ["item"])
    if metrics["rows"]:
        return _rank_pairs_with_hubs(members, hubs, ranking, hub_size)
    return ranking.best(_count_symmetric_pairs(_join_cooccurrences(members, members)))
