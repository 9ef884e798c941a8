"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band of
SetSketch registers are compared with a joint estimator, and possible matches form candidate
clusters. Edges within each cluster are then verified on the full sets. Only candidates' texts are
shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm import setsketch
from activitymart.llm.batches import map_column
from activitymart.llm.linking import Comparison, Tiling, link_groups
from activitymart.llm.tables import read_corpus
from activitymart.llm.text import digest, key_by_text_digest, normalise_text
from activitymart.operators.bloom import sparse_left_join, prefilter_by_keys
from activitymart.sources.scratch import materialize

_SKETCH_SCHEMA = "n_shingles long, set_digest binary, registers binary"
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_digest": pa.binary(), "registers": pa.binary()}
)
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """The criteria for matching two documents and the tolerated false negative rate.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's set holds its distinct
    shingles of ``shingle_words`` consecutive words; a shorter document is a single shingle.
    ``miss_chance`` applies to a pair exactly at the threshold and falls steeply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range.")


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 1)]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (
            setsketch.mix_hash64(hashes) + word_hashes[offset : offset + len(hashes)]
        )
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_sketches(width: int, texts: pa.Array) -> pa.Array:
    def sketch_text(text: bytes) -> tuple:
        hashes = _shingle_hashes(text, width)
        if not len(hashes):
            return 0, None, None
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            setsketch.sketch(hashes).tobytes(),
        )

    return pa.array(map(sketch_text, texts.cast(pa.binary()).to_pylist()), _SKETCH_TYPE)


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group nodes that share an LSH bucket, deduplicating buckets with identical members."""
    width = setsketch.band_width(similarity.threshold, similarity.miss_chance / 2)
    band_bytes = width * setsketch.REGISTER_TYPE.itemsize
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(setsketch.REGISTERS // width - 1)),
        lambda band: F.xxhash64(
            band, F.substring("registers", band * band_bytes + 1, band_bytes)
        ),
    )
    banded = nodes.select("node", F.explode(buckets).alias("bucket"))
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group"))
        .filter("size > 1")
        .groupBy("group", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("group")
    )
    sketch_bytes = F.lit(setsketch.REGISTERS * setsketch.REGISTER_TYPE.itemsize)
    members = prefilter_by_keys(banded, shared_buckets.select("bucket")).join(
        shared_buckets, "bucket"
    )
    return members.withColumnRenamed("bucket", "group").withColumn(
        "bytes", sketch_bytes
    )


def _may_be_similar(
    similarity: SimilarityConfig, left: pa.Table, right: pa.Table
) -> np.ndarray:
    def decode_registers(table: pa.Table) -> np.ndarray:
        buffer = b"".join(table["registers"].to_pylist())
        return np.frombuffer(buffer, setsketch.REGISTER_TYPE).reshape(
            -1, setsketch.REGISTERS
        )

    n_higher, n_lower = np.zeros((2, len(left), len(right)))
    right_registers = decode_registers(right)
    for row, left_registers in enumerate(decode_registers(left)):
        n_higher[row] = (left_registers > right_registers).sum(axis=1, dtype=np.uint16)
        n_lower[row] = (left_registers < right_registers).sum(axis=1, dtype=np.uint16)
    left_sizes = left["n_shingles"].to_numpy()[:, None]
    left_fraction = left_sizes / (left_sizes + right["n_shingles"].to_numpy())
    pair_stats = n_higher, n_lower, left_fraction
    return setsketch.may_reach(
        similarity.threshold, *pair_stats, similarity.miss_chance / 2
    )


def _is_similar(
    similarity: SimilarityConfig, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Test every pair's exact Jaccard similarity by multiplying shingle membership matrices."""
    vocabulary: dict[tuple, int] = {}

    def encode_shingles(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows, shingles = [], []
        for row, text in enumerate(table["text"].cast(pa.binary()).to_pylist()):
            words = text.lower().split()
            shifted = (
                words[offset:]
                for offset in range(min(similarity.shingle_words, len(words)))
            )
            shingle_ids = {
                vocabulary.setdefault(shingle, len(vocabulary))
                for shingle in zip(*shifted)
            }
            rows += [row] * len(shingle_ids)
            shingles += shingle_ids
        return np.array(rows, np.int64), np.array(shingles, np.int64)

    def build_matrix(
        n_rows: int, rows: np.ndarray, shingles: np.ndarray, batch: np.ndarray
    ):
        in_batch = np.isin(shingles, batch)
        matrix = np.zeros((n_rows, len(batch)), np.float32)
        matrix[rows[in_batch], np.searchsorted(batch, shingles[in_batch])] = 1
        return matrix

    left_coords = encode_shingles(left)
    right_coords = encode_shingles(right)
    shared_shingles = np.intersect1d(left_coords[1], right_coords[1])
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_MATMUL):
        batch = shared_shingles[start : start + _SHINGLES_PER_MATMUL]
        product = (
            build_matrix(len(left), *left_coords, batch)
            @ build_matrix(len(right), *right_coords, batch).T
        )
        intersection += product.astype(np.int64)
    union = (
        np.bincount(left_coords[0])[:, None]
        + np.bincount(right_coords[0])
        - intersection
    )
    threshold = Fraction(similarity.threshold).limit_denominator()
    return intersection * threshold.denominator >= union * threshold.numerator


def _filter_candidates(
    similarity: SimilarityConfig, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Filter ``nodes`` to those that may match another node, based on their ``texts``.

    Only shingles that occur in at least two nodes count towards an overlap. A match requires an
    overlap of at least ``threshold`` of each set, and a higher fraction of the smaller set, which
    ``can_lead`` flags. This prunes pages that share a template but have unique content, at linear
    cost. A hash collision can only retain an extra node.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        encoded = batch.cast(pa.binary()).to_pylist()
        hashes = [
            _shingle_hashes(text, similarity.shingle_words).view(np.int64)
            for text in encoded
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    shingles = F.explode(map_column(F.col("text"), hash_shingles, "array<long>")).alias(
        "shingle"
    )
    unshared_counts = (
        texts.select("node", shingles)
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    shared_fraction = 1 - F.zeroifnull("count") / F.col("n_shingles") + 1e-9
    threshold = similarity.threshold
    return (
        nodes.join(unshared_counts, "node", "left")
        .filter(shared_fraction >= threshold)
        .select(
            "node",
            (shared_fraction >= 2 * threshold / (1 + threshold)).alias("can_lead"),
        )
    )


def _link_similar_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tiling: Tiling
) -> DataFrame:
    """Return each linked ``node`` with its connected component as ``group``."""

    def attach_texts(subset: DataFrame) -> DataFrame:
        texts = docs.select(
            normalise_text().alias("text"), digest(normalise_text()).alias("digest")
        )
        node_digests = materialize(subset.join(nodes.select("node", "digest"), "node"))
        return (
            sparse_left_join(texts, node_digests, ["digest"])
            .dropna(subset="node")
            .dropDuplicates(["node"])
        )

    def find_candidates(
        fetch_texts: Callable[[DataFrame], DataFrame], subset: DataFrame
    ) -> DataFrame:
        return _filter_candidates(
            similarity, nodes.join(subset, "node", "left_semi"), fetch_texts(subset)
        )

    buckets = materialize(_bucket_members(nodes, similarity))
    centrality = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    sketch_comparison = Comparison(
        prefilter_by_keys(
            nodes.select("node", "n_shingles", "registers"), buckets.select("node")
        ),
        partial(_may_be_similar, similarity),
        centrality,
        partial(find_candidates, attach_texts),
    )
    candidate_clusters = materialize(
        attach_texts(link_groups(buckets, sketch_comparison, tiling))
    )
    exact_comparison = Comparison(
        candidate_clusters.select("node", "text"),
        partial(_is_similar, similarity),
        centrality,
        partial(
            find_candidates,
            lambda subset: candidate_clusters.join(subset, "node", "left_semi"),
        ),
    )
    members = candidate_clusters.select(
        "group", "node", F.octet_length("text").alias("bytes")
    )
    return link_groups(members, exact_comparison, tiling)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, tiling: Tiling
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``n_shingles`` and component (``group``)."""
    sketch = map_column(
        normalise_text(),
        partial(_compute_sketches, similarity.shingle_words),
        _SKETCH_SCHEMA,
    )
    with_sketch = docs.select(
        "doc_id", digest(normalise_text()).alias("digest"), sketch.alias("sketch")
    )
    sketches = materialize(with_sketch.select("doc_id", "digest", "sketch.*"))
    # Node ids are nondeterministic, but stable once materialized.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .drop("doc_id")
        .dropDuplicates(["set_digest"])
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _link_similar_nodes(docs, nodes, similarity, tiling)
    groups = nodes.select("node", "set_digest").join(components, "node", "left")
    groups = materialize(
        groups.select("set_digest", F.coalesce("group", "node").alias("group"))
    )
    labelled = sketches.join(groups, "set_digest", "left")
    return materialize(labelled.select("doc_id", "digest", "n_shingles", "group"))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest ``doc_id`` in the connected component, and the document with
    that id is kept. Every edge is verified on the full shingle sets, and neither buckets nor
    candidate clusters are capped in size.

    A null or blank text has no shingles and matches nothing. Rows are matched on text alone, so
    duplicate rows get the same result. A row with a null id can connect other rows but is never
    kept. Other columns are ignored.
    """
    labelled = _assign_components(docs, similarity, tiling)
    min_ids = labelled.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    component_id = F.coalesce("smallest", "doc_id")
    return labelled.join(materialize(min_ids), "group", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Deduplicate documents to exactly one row per component, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last; if several rows share that id,
    only one is kept. Rows with null or blank text match nothing, so they are all kept.
    """
    labelled = _assign_components(docs, similarity, tiling).dropna(subset="group")
    canonical = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    group_stats = labelled.groupBy("group").agg(
        canonical.alias("first"), F.count("*").alias("size")
    )
    canonical_lookup = labelled.join(
        materialize(group_stats.filter("size > 1")), "group"
    )
    canonical_lookup = materialize(
        canonical_lookup.select("digest", "first").distinct()
    )

    joined = sparse_left_join(key_by_text_digest(docs), canonical_lookup, ["digest"])
    singletons = joined.filter("first is null")
    canonical_rows = joined.filter(
        "digest = first.digest and row.doc_id <=> first.doc_id"
    )
    return singletons.unionByName(canonical_rows.dropDuplicates(["digest"])).select(
        "row.*"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicates in the corpus using three-word shingles and a 0.85 Jaccard threshold."""
    return find_near_duplicates(read_corpus(spark, folder), SimilarityConfig(3, 0.85))
