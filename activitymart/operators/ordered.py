"""Running totals and previous/next values, computed without sending a hot key to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from activitymart.operators.joins import has_hot_key, find_hot_keys
from activitymart.sources.scratch import materialize


def _preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def scan_in_order(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns over ``key`` ordered by ``order``, splitting hot keys into slices.

    Each mapping is from an output column name to its source column:

    - ``totals``: the sum over all preceding rows, 0 for the first row
    - ``previous``: the last non-null value in the preceding rows
    - ``following``: the first non-null value in the following rows

    ``slice_by`` must be non-decreasing in ``order``, e.g. a timestamp truncated to the minute. For
    a hot key, windows run within each slice and per-slice aggregates carry values across slices,
    so a task holds at most one of its slices or one row per slice. Every other key is a single
    slice. In both cases the rows are shuffled once. Keys must be non-null, and ``order`` must be
    unique within a key.
    """
    staged = materialize(rows.withColumn("_slice", slice_by))
    is_hot = has_hot_key(key, find_hot_keys(staged, key))
    sliced = staged.withColumn("_slice", F.when(is_hot, F.col("_slice")))
    slice_key = [*key, "_slice"]
    slice_aggs, carry_cols, output_cols = [], [], {}

    for name, source in (totals or {}).items():
        carry_name = f"_carried_{name}"
        slice_aggs.append(F.sum(source).alias(carry_name))
        carry_cols.append(
            F.sum(carry_name)
            .over(_preceding_rows_window(key, ["_slice"]))
            .alias(carry_name)
        )
        running_sum = F.sum(source).over(_preceding_rows_window(slice_key, order))
        output_cols[name] = F.zeroifnull(running_sum) + F.zeroifnull(carry_name)

    for columns, direction, boundary_agg in (
        (previous, F.asc, F.max_by),
        (following, F.desc, F.min_by),
    ):
        for name, source in (columns or {}).items():
            carry_name = f"_carried_{name}"
            slice_window = _preceding_rows_window(
                slice_key, [direction(column) for column in order]
            )
            carry_window = _preceding_rows_window(key, [direction("_slice")])
            sort_key = F.when(F.isnotnull(source), F.struct(*order))
            slice_aggs.append(boundary_agg(source, sort_key).alias(carry_name))
            carry_cols.append(
                F.last(carry_name, ignorenulls=True)
                .over(carry_window)
                .alias(carry_name)
            )
            output_cols[name] = F.coalesce(
                F.last(source, ignorenulls=True).over(slice_window), carry_name
            )

    carry_values = (
        sliced.filter(is_hot)
        .groupBy(*slice_key)
        .agg(*slice_aggs)
        .select(*slice_key, *carry_cols)
    )
    result = sliced.join(carry_values, slice_key, "left").withColumns(output_cols)
    return result.select(*rows.columns, *output_cols)
