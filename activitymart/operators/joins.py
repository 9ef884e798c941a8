"""Joins and unions for large, skewed tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key for the fraction of rows sampled to detect hot keys.
HOT_KEY_SAMPLE = "spark.activitymart.hotKeySample"
_DEFAULT_SAMPLE_FRACTION = 0.01
# A key is hot if it would fill a shuffle partition alone, assuming at least this many partitions.
_MIN_PARTITIONS = 1000
# Lower counts cannot be distinguished from sampling noise.
_MIN_SAMPLE_COUNT = 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input files without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of keys with a large share of the rows, at most one per shuffle partition.

    Hot keys are detected from a sample. They only affect the execution strategy, never the result.
    """
    max_keys = max(_MIN_PARTITIONS, shuffle_partitions(rows))
    fraction = float(
        rows.sparkSession.conf.get(HOT_KEY_SAMPLE, str(_DEFAULT_SAMPLE_FRACTION))
    )
    sampled = rows.select(F.xxhash64(*key).alias("hash")).sample(fraction, seed=0)
    key_counts = dict(
        sampled.rollup("hash").count().orderBy(F.desc("count")).take(max_keys + 1)
    )
    threshold = max(_MIN_SAMPLE_COUNT, key_counts.pop(None, 0) / max_keys)
    return [key_hash for key_hash, count in key_counts.items() if count >= threshold]


def has_hot_key(key: Sequence[str], hot_hashes: list[int]) -> Column:
    """Return a predicate that is true when the hash of a row's key is in ``hot_hashes``."""
    return F.xxhash64(*key).isin(hot_hashes)


def _skew_join(
    rows: DataFrame,
    unskewed: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    hot_hashes: list[int],
) -> DataFrame:
    """Shuffle join the ``unskewed`` rows and broadcast join the hot-key subset of ``rows``."""
    shuffle_joined = unskewed.join(lookup, key, how)
    if not hot_hashes:
        return shuffle_joined
    is_hot = has_hot_key(key, hot_hashes)
    hot_key_lookup = F.broadcast(lookup.filter(is_hot))
    return shuffle_joined.unionByName(
        rows.filter(is_hot).join(hot_key_lookup, key, how)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with one row per key (inner, left, semi or anti).

    A lookup that is known to be small is broadcast. Otherwise only its hot-key rows are broadcast,
    and the remaining keys use a shuffle join. Adaptive query execution cannot handle this skew: it
    does not split partitions when one side is an aggregate on the join key, as lookups usually
    are. Salting does not help either, because exact duplicates stay in the same partition.

    Both sides must have the same join key types. Hot key detection reads ``rows`` once more. If
    that costs more than a scan, pass a stored table with the same hot keys as ``skewed_like``.
    """
    key = list(key)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    sample_source = rows if skewed_like is None else skewed_like
    hot_hashes = (
        [] if fits_broadcast(sample_source) else find_hot_keys(sample_source, key)
    )
    return _skew_join(
        rows, rows.filter(~has_hot_key(key, hot_hashes)), lookup, key, how, hot_hashes
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to any lookup, like ``lookup_join`` but for loops.

    Hot keys are detected once, and the remaining rows are partitioned by key and cached until the
    context exits, so each join shuffles only its lookup. Lost partitions are recomputed from
    ``rows``.
    """
    key = list(key)
    if fits_broadcast(rows):
        yield lambda lookup: lookup_join(rows, lookup, key, how)
        return
    hot_hashes = find_hot_keys(rows, key)
    unskewed = (
        rows.filter(~has_hot_key(key, hot_hashes))
        .repartition(*key)
        .sortWithinPartitions(*key)
    )
    unskewed.persist()
    try:
        yield lambda lookup: _skew_join(rows, unskewed, lookup, key, how, hot_hashes)
    finally:
        unskewed.unpersist()
