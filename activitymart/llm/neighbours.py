"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The index is a materialized table split into equal-sized shards. Each query is routed only to the
shards holding the cells it probes, where the entries of those cells are reranked by exact score.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.batches import list_offsets, map_column
from activitymart.llm.multi_index import Codebooks
from activitymart.llm.tables import read_corpus
from activitymart.operators.joins import shuffle_partitions
from activitymart.operators.ranking import top_per_key
from activitymart.sources.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_PROBES_SCHEMA = "array<struct<shard: long, cells: array<int>>>"
_PROBES_TYPE = pa.list_(pa.struct({"shard": pa.int64(), "cells": pa.list_(pa.int32())}))
_ENTRIES_PER_CELL = 16
_QUERIES_PER_TASK = 1024
_QUERIES_PER_MATMUL = 256


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null id and a finite, nonzero vector."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid = rows.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid.distinct().withColumn("fingerprint", F.xxhash64("vec_id", "vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Range partitioning of entries into shards by cell. A large cell spans several shards."""

    codebooks: Codebooks
    starts: np.ndarray
    shard_entries: int

    def shards(self, entries: pa.StructArray) -> pa.Array:
        cells, fingerprints = (column.to_numpy() for column in entries.flatten())
        positions = self.starts[cells] + fingerprints % (
            self.starts[cells + 1] - self.starts[cells]
        )
        return pa.array(positions // self.shard_entries)

    def _visit(
        self, query: np.ndarray, cell_sizes: list[int], min_entries: int
    ) -> np.ndarray:
        visited = []
        for cell in self.codebooks.traverse(query):
            if cell_sizes[cell]:
                visited.append(cell)
                min_entries -= cell_sizes[cell]
                if min_entries <= 0:
                    break
        return np.sort(np.array(visited, np.int32))

    def probes(self, min_entries: int, queries: pa.Array) -> pa.Array:
        """Return each query's nearest cells, grouped by shard, covering ``min_entries`` entries."""
        cell_sizes = np.diff(self.starts).tolist()
        probes = []
        for query in _to_matrix(queries):
            cells = self._visit(query, cell_sizes, min_entries)
            first_shard = self.starts[cells] // self.shard_entries
            last_shard = (self.starts[cells + 1] - 1) // self.shard_entries
            shards = np.arange(first_shard[0], last_shard[-1] + 1)
            spans = np.searchsorted(last_shard, shards), np.searchsorted(
                first_shard, shards, side="right"
            )
            shard_spans = np.column_stack([shards, *spans])[
                spans[0] < spans[1]
            ].tolist()
            probes.append(
                [(shard, cells[start:end]) for shard, start, end in shard_spans]
            )
        return pa.array(probes, _PROBES_TYPE)


def _rerank(
    count: int, probes: pa.RecordBatch, entries: pa.Table, vectors: np.ndarray
) -> pa.Table:
    """Return the top ``count`` entries in each probe's cells. Entries must be sorted by cell."""
    queries = _to_matrix(probes["vector"])
    query_ids = probes["vec_id"].to_numpy()
    query_fingerprints = probes["fingerprint"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    probed_cells = probes["cells"].flatten().to_numpy()
    cell_order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[cell_order]
    query_rows = probes["cells"].value_parent_indices().to_numpy()[cell_order]

    approx_scores = np.full((len(queries), len(vectors)), -np.inf)
    for cell, start, end in zip(cells, starts, [*starts[1:], len(vectors)]):
        rows = query_rows[slice(*np.searchsorted(probed_cells, [cell, cell + 1]))]
        approx_scores[rows, start:end] = queries[rows] @ vectors[start:end].T
    approx_scores[
        (query_ids[:, None] == ids) & (query_fingerprints[:, None] == fingerprints)
    ] = -np.inf

    # Matrix multiplication can round identical vectors differently. Rescore all entries above or
    # within tolerance of the cutoff in a fixed summation order, so ties are exact and broken by id.
    k = min(count, len(vectors))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff = np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance
    rows, columns = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(rows))
    for query_dim, entry_dim in zip(queries.T, vectors.T):
        scores += query_dim[rows] * entry_dim[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    hits = (
        query_ids[rows[top_k]],
        query_fingerprints[rows[top_k]],
        ids[columns[top_k]],
        scores[top_k],
    )
    return pa.table(list(hits), _HITS_SCHEMA)


def _search_shard(count: int, probes: pa.Table, entries: pa.Table) -> pa.Table:
    if not len(probes) or not len(entries):
        return _HITS_SCHEMA.empty_table()
    entries = entries.sort_by("cell")
    vectors = _to_matrix(entries["vector"])
    batches = probes.to_batches(_QUERIES_PER_MATMUL)
    return pa.concat_tables(
        _rerank(count, batch, entries, vectors) for batch in batches
    )


class MultiIndex:
    """An inverted multi-index over a table's ``embedding`` column, keyed by ``vec_id``.

    The codebooks, with at most ``max_centroids`` centroids each, are fitted on a hash sample of at
    most ``sample_size`` rows. Only that sample and one count per cell are collected to the driver.

    Rows with a null id are excluded, as are vectors that are null, zero, contain a null or
    non-finite value, or differ from the most common dimension. Duplicate rows count once, and
    other columns are ignored. The same rules apply to queries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_size: int = 32_768,
        max_centroids: int = 512,
        shard_entries: int = 8192,
    ):
        valid = materialize(_filter_valid_vectors(vectors))
        length_counts = valid.groupBy(F.size("vector").alias("length")).count()
        self.length, self.size = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not self.size:
            return
        valid = valid.filter(F.size("vector") == self.length)
        sampled = valid.filter(F.pmod("fingerprint", F.lit(self.size)) < sample_size)
        self._sample = _to_matrix(
            sampled.orderBy("fingerprint").limit(sample_size).toArrow()["vector"]
        )
        n_centroids = min(max_centroids, math.isqrt(self.size // _ENTRIES_PER_CELL) + 1)
        codebooks = Codebooks.fit(self._sample, n_centroids)

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(batch)), pa.int32())

        cell = map_column(F.col("vector"), assign_cells, "int")
        self._entries = materialize(valid.withColumn("cell", cell))
        cell_counts = self._entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.n_cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        n_shards = math.ceil(self.size / shard_entries)
        self._layout = _ShardLayout(
            codebooks, list_offsets(cell_sizes), math.ceil(self.size / n_shards)
        )

    def search(self, queries: DataFrame, count: int, recall: float = 0.97) -> DataFrame:
        """Return the approximate top ``count`` entries by inner product for each query.

        Columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``;
        ties go to the smaller id. A query never matches its own row, and returns all other entries
        if there are too few. It scans enough entries to reach the target ``recall`` on this data;
        a recall of 1 scans them all.
        """
        if not self.size:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        scan_fraction = self._layout.codebooks.share_for_recall(
            self._sample, count, recall
        )
        find_probes = partial(
            self._layout.probes, max(math.ceil(scan_fraction * self.size), count + 1)
        )
        query_probes = map_column(F.col("vector"), find_probes, _PROBES_SCHEMA)
        queries = _filter_valid_vectors(queries).filter(F.size("vector") == self.length)
        n_partitions = shuffle_partitions(queries)
        probes = materialize(
            queries.repartition(n_partitions).select("*", F.inline(query_probes))
        )

        # Salt hot shards by replicating them across lanes, which bounds the queries per task.
        n_lanes = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
        lane_counts = materialize(probes.groupBy("shard").agg(n_lanes))
        shard = map_column(F.struct("cell", "fingerprint"), self._layout.shards, "long")
        shard_lanes = lane_counts.selectExpr(
            "shard", "explode(sequence(0L, lanes - 1)) as lane"
        )
        sides = (
            probes.join(lane_counts, "shard").withColumn(
                "lane", F.pmod("fingerprint", "lanes")
            ),
            self._entries.withColumn("shard", shard).join(shard_lanes, "shard"),
        )
        grouped_probes, grouped_entries = (
            side.repartition(n_partitions, "shard", "lane").groupBy("shard", "lane")
            for side in sides
        )
        hits = grouped_probes.cogroup(grouped_entries).applyInArrow(
            lambda lane_probes, lane_entries: _search_shard(
                count, lane_probes, lane_entries
            ),
            "query_id long, query long, vec_id long, score double",
        )
        top_hits = top_per_key(
            hits, ["query_id", "query"], [F.desc("score"), "vec_id"], count
        )
        return top_hits.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def measure_recall(
        self, queries: DataFrame, count: int, recall: float = 0.97
    ) -> float:
        """Return the fraction of true neighbours that ``search`` finds for these queries."""
        pair_columns = ["query_id", "vec_id"]
        exact = materialize(self.search(queries, count, recall=1).select(*pair_columns))
        missed = exact.exceptAll(
            self.search(queries, count, recall).select(*pair_columns)
        )
        return 1 - missed.count() / max(exact.count(), 1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, folder, "embeddings")
    return MultiIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), count=20)
