"""Best-fit packing of documents into training sequences, keeping related documents apart."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.tables import read_corpus, tokenizer_file
from activitymart.llm.text import normalise_text
from activitymart.llm.token_counts import DEFAULT_TOKENIZER, count_tokens
from activitymart.operators.copies import replicate_rows
from activitymart.operators.joins import shuffle_partitions
from activitymart.session import add_package_to_worker_path
from activitymart.sources.scratch import materialize_with_metrics

_PIECE_COLUMNS = ("doc_id", "token_start", "n_tokens", "source", "cluster")


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each piece, given as (size, source bit, cluster bit).

    Open bins are sorted by remaining capacity and track their sources and clusters as bitmasks.
    The search starts at the fullest bin that fits the piece and continues until it finds one with
    neither bit set.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_ids = count()
    for size, source_bit, cluster_bit in pieces:
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = next(bin_ids)
            source_mask = 0
            cluster_mask = 0
        yield bin_id, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a shard as its own bit, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _pack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    pieces = shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_COLUMNS)]
    )
    sizes = pieces["n_tokens"].to_pylist()
    assignments = best_fit(
        zip(sizes, _bits(pieces["source"]), _bits(pieces["cluster"])), capacity
    )
    base_bin_id = pieces["shard"][0].as_py() << 32
    bin_ids, offsets = zip(
        *((base_bin_id + local_id, offset) for local_id, offset in assignments)
    )
    packed = pieces.select(_PIECE_COLUMNS).append_column(
        "bin_id", pa.array(bin_ids, pa.int64())
    )
    return packed.append_column("bin_offset", pa.array(offsets, pa.int64()))


def _label_column(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(None)).cast("string")


def pack(
    docs: DataFrame,
    capacity: int,
    source_col: str | None = "source",
    cluster_col: str | None = "cluster",
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack documents of length ``n_tokens`` into bins of ``capacity`` tokens, one row per piece.

    Each row maps ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, to ``bin_offset``
    in ``bin_id``. Only documents longer than a bin are split, and none are truncated. No bin holds
    two pieces from the same source (``source_col``) or duplicate cluster (``cluster_col``). Nulls
    never conflict, and passing None for a column disables that constraint.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, regardless of source, and
    each shard is packed longest first, with ties broken by id. The result does not depend on input
    partitioning. Duplicate rows and rows with a null id are packed like any other. A document with
    no tokens or a null length gets one row with a null bin. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A bin must hold at least one token.")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    doc_counts = docs.groupBy(
        "doc_id",
        length,
        _label_column(source_col).alias("source"),
        _label_column(cluster_col).alias("cluster"),
    ).agg(F.count("*").alias("copy"))
    token_starts = F.expr(
        f"explode(sequence(0L, greatest(length - 1, 0), {capacity:d}))"
    )
    pieces, metrics = materialize_with_metrics(
        replicate_rows(doc_counts, "copy")
        .withColumn("token_start", token_starts)
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("token_start"), F.lit(capacity))
        )
    )

    add_package_to_worker_path()
    shard = F.pmod(
        F.xxhash64(*_PIECE_COLUMNS, "copy"),
        F.lit(metrics["rows"] // pieces_per_shard + 1),
    )
    null_long = F.lit(None).cast("long")
    empty_docs = pieces.filter("n_tokens = 0").select(
        *_PIECE_COLUMNS, null_long.alias("bin_id"), null_long.alias("bin_offset")
    )
    return (
        pieces.filter("n_tokens > 0")
        .select(*_PIECE_COLUMNS, shard.alias("shard"))
        .repartition(shuffle_partitions(docs), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(capacity, shard), empty_docs.schema)
        .unionByName(empty_docs)
    )


def fill_bins(pieces: DataFrame, tokenized_docs: DataFrame) -> DataFrame:
    """Assemble each bin's token ``ids``, along with its ``doc_ids`` and their start offsets.

    ``tokenized_docs`` holds the token ``ids`` of each packed document. Here ``doc_id`` must be
    unique and non-null.
    """
    piece_tokens = F.expr("slice(ids, int(token_start) + 1, int(n_tokens))").alias(
        "ids"
    )
    packed = pieces.dropna(subset="bin_id").join(
        tokenized_docs.select("doc_id", "ids"), "doc_id"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", piece_tokens))
    )
    return packed.groupBy("bin_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["bin_offset"].alias("starts"),
    )


def pack_texts(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Count tokens and ``pack`` the documents, treating identical texts as a duplicate cluster."""
    labelled = docs.select(
        "doc_id", "text", "source", F.md5(normalise_text()).alias("cluster")
    )
    return pack(count_tokens(labelled, tokenizer_path), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bin assignments that pack the corpus into sequences of 2,048 tokens."""
    return pack_texts(read_corpus(spark, folder), tokenizer_file(DEFAULT_TOKENIZER))
