"""Deduplicate wide tables that have few duplicates, and replicate rows by a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.operators.bloom import sparse_left_join
from activitymart.operators.joins import fits_broadcast, shuffle_partitions
from activitymart.sources.scratch import materialize


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per key. Keys must not be null.

    Duplicates are detected from the key column alone, and only their rows are shuffled.
    """
    if fits_broadcast(rows):
        return rows.dropDuplicates([key])
    duplicate_keys = (
        rows.groupBy(key).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    with_counts = sparse_left_join(rows, materialize(duplicate_keys), [key])
    deduplicated = with_counts.filter("_copies > 1").dropDuplicates([key])
    return (
        with_counts.filter("_copies is null")
        .unionByName(deduplicated)
        .select(rows.columns)
    )


def replicate_rows(
    rows: DataFrame, count_column: str, chunk: int = 100_000
) -> DataFrame:
    """Replicate each row by its ``count_column`` value, replacing it with a zero-based copy index.

    Large counts are split into chunks and repartitioned before exploding, so that no single task
    generates too many rows.
    """
    num_copies = F.col(count_column)
    chunk_start = F.col("_first")
    chunks = rows.filter(num_copies > 0).withColumn(
        "_first",
        F.explode(F.sequence(F.lit(0).cast("long"), num_copies - 1, F.lit(chunk))),
    )
    copy_indices = F.sequence(chunk_start, F.least(chunk_start + chunk, num_copies) - 1)
    repartitioned = chunks.repartition(shuffle_partitions(rows))
    return repartitioned.withColumn(count_column, F.explode(copy_indices)).drop(
        "_first"
    )
