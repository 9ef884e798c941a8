"""Latest-row and top-k selection per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, plus any per-key ``aggregates``.

    Implemented as an aggregation, so it also works on streaming DataFrames.
    """
    value_cols = [column for column in rows.columns if column not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        rows.groupBy(*key)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key in ``order``, with their 1-based rank as ``place``.

    Spark pushes the row number filter down as a limit before the shuffle, so each map task emits
    at most ``k`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)
