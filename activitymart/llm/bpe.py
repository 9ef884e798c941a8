"""Byte-level BPE encoding and decoding using a ``tiktoken`` merge rank file.

Pending merges are kept in a priority queue indexed by rank, which avoids rescanning for the next
one. The cost is therefore roughly linear in the pre-token length rather than quadratic.
"""

import base64
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.batches import map_column
from activitymart.llm.pretokens import STANDARD_PATTERN, pre_tokenize
from activitymart.llm.tables import read_corpus, tokenizer_file
from activitymart.llm.text import normalise_text

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
_PRE_TOKEN_CACHE_SIZE = 400_000


class RankQueue:
    """Priority queue of merge positions, ordered by lowest rank and then leftmost position.

    Each rank has a bucket of positions, tracked in a two-level bitmap. A leaf word has one bit for
    each of 256 buckets and the root has one bit per leaf, so two find-first-set operations locate
    the lowest non-empty bucket.
    """

    __slots__ = ("root", "_leaves", "_buckets")

    def __init__(self, num_ranks: int):
        self.root = 0
        self._leaves = [0] * ((num_ranks >> 8) + 1)
        self._buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            self._leaves[rank >> 8] |= 1 << (rank & 255)
            self.root |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, int]:
        """Remove and return the next rank and position. The queue is empty when ``root`` is 0."""
        leaf_bit = self.root & -self.root
        leaf = leaf_bit.bit_length() - 1
        word = self._leaves[leaf]
        rank_bit = word & -word
        rank = (leaf << 8) + rank_bit.bit_length() - 1
        bucket = self._buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self._buckets[rank]
            self._leaves[leaf] = word ^ rank_bit
            if word == rank_bit:
                self.root ^= leaf_bit
        return rank, position


class Codec:
    """BPE encoder and decoder for Arrow arrays. A token's merge rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = STANDARD_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._ranks, self._pattern = ranks, pattern
        self._ids = lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._merge)

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Encode one pre-token as ids, tracking its parts in a linked list of start offsets."""
        get_rank, size = self._ranks.get, len(data)
        if data in self._ranks:
            return (get_rank(data),)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        # Current rank of each adjacent pair. Queue entries with a different rank are stale.
        pair_ranks = [get_rank(data[pos : pos + 2]) for pos in range(size - 1)] + [None]
        queue = RankQueue(len(self._tokens))
        for pos, rank in enumerate(pair_ranks):
            if rank is not None:
                queue.push(rank, pos)

        while queue.root:
            rank, pos = queue.pop()
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            end = next_pos[pos] = next_pos[removed_pos]
            prev_pos[end] = pos
            pair_ranks[removed_pos] = pair_ranks[pos] = None
            for left, right in (prev_pos[pos], pos), (pos, end):
                if left >= 0 and right < size:
                    rank = pair_ranks[left] = get_rank(data[left : next_pos[right]])
                    if rank is not None:
                        queue.push(rank, left)

        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(data[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return tuple(ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts, self._pattern)
        dict_encoded = pre_tokens.flatten().cast(pa.binary()).dictionary_encode()
        # Long pre-tokens bypass the cache: they rarely repeat and would make its memory unbounded.
        dictionary_ids = [
            self._ids(data) if len(data) <= 64 else self._merge(data)
            for data in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(dictionary_ids, pa.list_(pa.int32())).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.flatten()
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids.values, None))
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), decoded, None)


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, pattern: str) -> Codec:
    """Build a codec from a rank file's bytes, reusing it and its pre-token cache across tasks."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return Codec({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    sequences = np.split(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
    )
    return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())


class BytePairEncoding:
    """Column functions for one ``.tiktoken`` file. They run row by row and need no shuffle.

    Special tokens are treated as ordinary text. Null or empty text encodes to an empty list.
    """

    def __init__(self, ranks_path: str, pattern: str = STANDARD_PATTERN):
        self._rank_file = Path(ranks_path).read_bytes()
        self._pattern = pattern

    def _encode(self, texts: pa.Array) -> pa.Array:
        return _get_codec(self._rank_file, self._pattern).encode(texts)

    def _decode(self, ids: pa.Array) -> pa.Array:
        return _get_codec(self._rank_file, self._pattern).decode(ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return pa.StructArray.from_arrays(
            [_pack_ids(ids), self._decode(ids)], ["ids", "decoded"]
        )

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token ids."""
        return map_column(normalise_text(text_col), self._encode, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, returning null if the list is null or has an unknown id."""
        return map_column(ids, self._decode, "binary")

    def round_trip(self, text_col: str = "text") -> Column:
        """Return the ``ids`` (little-endian uint32) and their ``decoded`` bytes in one pass."""
        return map_column(
            normalise_text(text_col), self._round_trip, "ids binary, decoded binary"
        )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning token counts and digests of both results."""
    round_trip = BytePairEncoding(tokenizer_file(DEFAULT_RANKS)).round_trip()
    return (
        read_corpus(spark, folder)
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            F.expr("length(coded.ids) div 4").alias("n_tokens"),
            F.sha2("coded.ids", 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )
