"""Start streaming queries and write their micro-batches exactly once.

Spark replays the last batch on restart. To keep writes idempotent, each batch is named after the
query id and batch id, and a table commits each batch name only once.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.parquet_table import ParquetTable
from activitymart.sources.targets import StoredTable

log = logging.getLogger(__name__)

# Name of the observed metrics that a stream can use to report dropped row counts by reason.
DROPPED = "dropped"
_REPORT_INTERVAL_SECONDS = 10
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keep state on disk rather than on the heap. Changelog checkpointing is deliberately disabled: in
# Spark 4.1, a task interrupted while committing a changelog causes its retries to fail as well.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    ``folder`` holds the checkpoint and output tables; reusing it resumes the stream. With a trigger
    ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one, it processes
    the available data and terminates. ``state_partitions`` is fixed on the first start and
    defaults to the session's shuffle partitions. ``index_bucket_keys`` is the number of keys per
    key index bucket when loading a Parquet table.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    index_bucket_keys: int = 1_000_000

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _log_dropped_rows(progress: StreamingQueryProgress) -> None:
    dropped_counts = {
        "late": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
    }
    if DROPPED in progress.observedMetrics:
        dropped_counts |= progress.observedMetrics[DROPPED].asDict()
    for reason, row_count in dropped_counts.items():
        if row_count:
            log.warning(
                "Batch %d dropped %d %s rows", progress.batchId, row_count, reason
            )


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: KeyedTable | StoredTable

    def wait(self) -> None:
        """Block until the query terminates, logging dropped row counts. Raise if it fails."""
        terminated, last_logged_batch_id = False, -1
        while not terminated:
            terminated = self.query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in self.query.recentProgress:
                if progress.numInputRows and progress.batchId > last_logged_batch_id:
                    last_logged_batch_id = progress.batchId
                    _log_dropped_rows(progress)

    def result(self) -> DataFrame:
        """Block until the query terminates, then read its output table."""
        self.wait()
        return self.table.read()


@contextmanager
def _override_startup_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config while a starting query takes its own copy."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a batch for the duration of the block. Lost partitions are recomputed."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def start(
    stream_df: DataFrame,
    settings: StreamSettings,
    table: KeyedTable | StoredTable,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> RunningStream:
    """Start a query calling ``write_batch(batch_df, batch_name)`` for batches not yet in ``table``.

    ``write_batch`` must write ``table`` last, and its writes to other tables must be idempotent.
    State is kept in RocksDB unless the session configures a state store provider.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        )
        if table.batch_size(batch_name) is None:
            write_batch(batch_df, batch_name)
        else:
            # The batch is already written, but Spark must still evaluate it to commit its state.
            batch_df.write.format("noop").mode("append").save()

    conf_overrides = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    }
    if settings.state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _override_startup_conf(spark, conf_overrides):
        return RunningStream(
            writer.start(checkpointLocation=settings.path("checkpoint")), table
        )


def append_to_table(
    stream_df: DataFrame, settings: StreamSettings, table_name: str
) -> RunningStream:
    """Append a stream's rows to ``table_name`` in the stream's folder."""
    table = ParquetTable(
        stream_df.sparkSession, settings.path(table_name), stream_df.schema
    )
    return start(stream_df, settings, table, table.append)


def upsert_into_table(
    aggregate_df: DataFrame,
    settings: StreamSettings,
    table_name: str,
    key_columns: Sequence[str],
) -> RunningStream:
    """Upsert a streaming aggregate into ``table_name``; each batch writes only its updated keys."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        settings.path(table_name),
        aggregate_df.schema,
        key_columns,
    )
    return start(aggregate_df, settings, table, table.upsert, "update")
