"""Streaming sources that read new files from a folder or replay a stored table from the start."""

import math
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from activitymart.operators.concurrency import map_concurrently
from activitymart.operators.joins import estimated_bytes
from activitymart.schema import TABLE_SCHEMAS
from activitymart.sources.parquet_table import ParquetTable
from activitymart.sources.scratch import scratch_folder
from activitymart.sources.tables import read_table, get_stored_table, write_table
from activitymart.streaming.runner import RunningStream, StreamSettings

REPLAY_BATCHES = 3
_BYTES_PER_TASK = 128 * 2**20
_MAX_FILES_PER_BATCH = 10_000
# Input size per state partition. Each has its own state store, which every batch opens and commits.
_MIN_BYTES_PER_STORE = 2**20
_MAX_BYTES_PER_STORE = 2**30


def read_folder_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = _MAX_FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` with the schema of table ``name`` or a subset of it."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema or TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Replay a stored table as a stream, for jobs whose result is independent of batch boundaries.

    A plain Parquet folder with enough files is streamed in place. Otherwise the rows are
    repartitioned round-robin into new files, so every batch spans the full time range.
    """
    table = get_stored_table(spark, folder, name, schema)
    df = table.read()
    num_files = len(df.inputFiles())
    if (
        num_files >= REPLAY_BATCHES
        and isinstance(table, ParquetTable)
        and not table.loads()
    ):
        source_path = table.path
    else:
        num_files = REPLAY_BATCHES * (
            estimated_bytes(df) // (REPLAY_BATCHES * _BYTES_PER_TASK) + 1
        )
        source_path = scratch_folder(spark, "inbox")
        write_table(df, source_path, num_files)
    files_per_batch = min(math.ceil(num_files / REPLAY_BATCHES), _MAX_FILES_PER_BATCH)
    return read_folder_stream(spark, source_path, name, files_per_batch, schema)


def create_replay_settings(*tables: DataFrame) -> StreamSettings:
    """Create settings with a new stream folder and a state partition count sized for ``tables``."""
    spark = tables[0].sparkSession
    total_bytes = sum(map(estimated_bytes, tables))
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_STORE + 2
    )
    num_partitions = max(parallelism, total_bytes // _MAX_BYTES_PER_STORE)
    return StreamSettings(
        scratch_folder(spark, "stream"), state_partitions=num_partitions
    )


def replay(
    spark: SparkSession,
    folder: str,
    job: Callable[..., RunningStream],
    *names: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Replay stored tables through ``job(*streams, settings)`` and return its final output."""
    streams = map_concurrently(
        spark, lambda name: replay_table(spark, folder, name, schema), names
    )
    settings = create_replay_settings(
        *(read_table(spark, folder, name, schema) for name in names)
    )
    return job(*streams, settings).result()


def replay_in_batches(batches: Iterable[DataFrame], name: str) -> Iterator[DataFrame]:
    """Append each batch of table ``name`` to one source folder, yielding its stream after each.

    Use this when batch boundaries matter, running the job on each stream with the same settings.
    """
    source_path = None
    for batch_df in batches:
        source_path = source_path or scratch_folder(batch_df.sparkSession, "inbox")
        batch_df.write.mode("append").parquet(source_path)
        yield read_folder_stream(
            batch_df.sparkSession, source_path, name, files_per_batch=None
        )
