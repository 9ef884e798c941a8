"""Running Arrow code in tasks on slices of bounded size."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitymart.session import add_package_to_worker_path

Values = TypeVar("Values", pa.Array, pa.RecordBatch)

# Working on a slice takes some tens of times its size in memory.
SLICE_BYTES = 2**21


def iter_slices(values: Values) -> Iterator[Values]:
    """The values in order, in parts of at most ``SLICE_BYTES`` or of a single value."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from iter_slices(values.slice(0, len(values) // 2))
        yield from iter_slices(values.slice(len(values) // 2))
    elif len(values):
        yield values


def map_column(
    values: Column, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column that ``compute`` makes from another one, slice by slice."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (compute(part) for batch in batches for part in iter_slices(batch))

    add_package_to_worker_path()
    return F.arrow_udf(over_slices, result_type)(values)


def map_rows(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Any number of rows that ``compute`` makes from each slice of rows."""
    add_package_to_worker_path()
    return rows.mapInArrow(
        lambda batches: (
            compute(part) for batch in batches for part in iter_slices(batch)
        ),
        schema,
    )


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
