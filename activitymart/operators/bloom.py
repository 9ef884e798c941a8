"""A distributed Bloom filter, stored as a table so it can exceed a single machine's memory.

This is a blocked Bloom filter: all bits for a key fall in one 64-bit word, so building takes a
single aggregation and probing a single join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitymart.operators.joins import (
    estimated_bytes,
    fits_broadcast,
    lookup_join,
    union_all,
)

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
# Maximum size (128 MB as rows of two longs) and load factor of a broadcast filter. At 16 keys
# per word it still rejects 75% of non-matching keys.
_MAX_BROADCAST_WORDS = 2**23
_MAX_KEYS_PER_WORD = 16
# Prefiltering adds two scans of the lookup keys, so the table must be this many times larger.
_MIN_SIZE_RATIO = 4


def _word(key: Sequence[str], words: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(words))


def _bits(key: Sequence[str]) -> Column:
    second_hash = f"xxhash64('bits', {', '.join(f'`{column}`' for column in key)})"
    positions = (
        f"int(shiftright({second_hash}, {6 * bit}) & 63)"
        for bit in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def _all_bits_set(key: Sequence[str]) -> Column:
    return _bits(key).bitwiseAND(F.col("_bits")).eqNullSafe(_bits(key))


def _build_filter_words(keys: DataFrame, words: int) -> DataFrame:
    by_word = keys.groupBy(_word(keys.columns, words).alias("_word"))
    return by_word.agg(F.bit_or(_bits(keys.columns)).alias("_bits"))


def build_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter over ``keys``.

    Returns one row per non-empty ``word``, with its ``bits`` and the total word count (``words``).
    """
    num_words = keys.count() // _KEYS_PER_WORD + 1
    filter_words = _build_filter_words(keys, num_words).toDF("word", "bits")
    return filter_words.withColumn("words", F.lit(num_words).cast("long"))


def probe_filter(
    rows: DataFrame, key: Sequence[str], bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: false if the key is definitely not in the filter, otherwise true."""
    first_row = bloom_filter.first()
    indexed = rows.withColumn(
        "_word", _word(key, first_row["words"] if first_row else 1)
    )
    filter_words = bloom_filter.selectExpr("word as _word", "bits as _bits")
    probed = lookup_join(indexed, filter_words, ["_word"], "left")
    return probed.select(*rows.columns, _all_bits_set(key).alias(flag_column))


def _broadcast_filter(lookup_keys: DataFrame) -> tuple[DataFrame, Column] | None:
    """Return a size-capped broadcast filter and its join condition, or None for too many keys."""
    key = lookup_keys.columns
    (num_keys,) = lookup_keys.select(F.approx_count_distinct(F.xxhash64(*key))).first()
    if num_keys > _MAX_BROADCAST_WORDS * _MAX_KEYS_PER_WORD:
        return None
    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_BROADCAST_WORDS)
    might_contain = (_word(key, num_words) == F.col("_word")) & _all_bits_set(key)
    return F.broadcast(_build_filter_words(lookup_keys, num_words)), might_contain


def try_prefilter(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame | None:
    """Return rows matching ``lookup_keys`` plus a few false positives, or None if not worthwhile.

    Use before an exact join of a large table with a batch, to filter the table during its scan
    instead of shuffling all of it. Small key sets are broadcast directly. Larger ones, up to about
    130 million keys, are broadcast as a size-capped Bloom filter.
    """
    if fits_broadcast(rows):
        return None
    if fits_broadcast(lookup_keys):
        return rows.join(
            F.broadcast(lookup_keys.distinct()), lookup_keys.columns, "left_semi"
        )
    if estimated_bytes(rows) < _MIN_SIZE_RATIO * estimated_bytes(lookup_keys):
        return None
    bloom_filter = _broadcast_filter(lookup_keys)
    return bloom_filter and rows.join(*bloom_filter, "left_semi")


def prefilter_by_keys(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``lookup_keys``. Use when most rows do not match."""
    bloom_filter = None if fits_broadcast(rows) else _broadcast_filter(lookup_keys)
    return rows.join(*bloom_filter, "left_semi") if bloom_filter else rows


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join wide ``rows`` to a materialized ``lookup`` table when few rows have a match.

    Rows rejected by a Bloom filter of the lookup keys skip the shuffle, at the cost of a second
    scan. Because ``lookup`` is materialized, adaptive query execution can split any hot key.
    """
    key = list(key)
    bloom_filter = (
        None if fits_broadcast(lookup) else _broadcast_filter(lookup.select(*key))
    )
    if bloom_filter is None:
        return rows.join(lookup, key, "left")
    joined_candidates = rows.join(*bloom_filter, "left_semi").join(lookup, key, "left")
    return union_all([joined_candidates, rows.join(*bloom_filter, "left_anti")])
