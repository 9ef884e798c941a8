"""Incremental table loads: insert-only, overwrite and merge, each retried and restartable."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from time import sleep

from pyspark.sql import DataFrame

from activitymart.operators.bloom import try_prefilter
from activitymart.operators.joins import fits_broadcast, lookup_join
from activitymart.sources.jdbc_table import JdbcTable
from activitymart.sources.key_index import KeyIndex
from activitymart.sources.parquet_table import ParquetTable
from activitymart.sources.scratch import materialized
from activitymart.sources.targets import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retry:
    """Maximum number of write attempts, including the first, and the delay between them."""

    attempts: int = 3
    pause_seconds: float = 3.0


@contextmanager
def _filter_new_rows(rows: DataFrame, known_keys: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows whose key is null or absent from ``known_keys``, keeping duplicates.

    The target table is usually much larger than a batch. In that case its keys are prefiltered by
    the batch's keys during the scan, and the remaining candidates are materialized so that the
    exact anti join is planned from their actual size.

    The keys of a large date-keyed table are also materialized. Spark's size estimate does not
    reflect the low cardinality of dates, and treating them as hot keys would cost three more scans.
    """
    key = known_keys.columns

    def anti_join(keys: DataFrame) -> DataFrame:
        return lookup_join(rows, keys, key, "left_anti").select(rows.columns)

    prefiltered_keys = try_prefilter(known_keys, rows.select(key))
    candidate_keys = (
        known_keys if prefiltered_keys is None else prefiltered_keys
    ).distinct()
    is_date_key = [dtype for _, dtype in known_keys.dtypes] == ["date"]
    if prefiltered_keys is not None or (
        is_date_key and not fits_broadcast(candidate_keys)
    ):
        with materialized(candidate_keys) as materialized_keys:
            yield anti_join(materialized_keys)
    else:
        yield anti_join(candidate_keys)


def _write_idempotently(
    table: StoredTable, write: Callable[[str], int], batch: str | None, retry: Retry
) -> int:
    """Run ``write`` with retries until the batch is committed, and return its row count.

    Each attempt first checks whether the table already has the batch, because a write can commit
    and still report a failure.
    """
    batch = batch or uuid.uuid4().hex

    def write_if_absent() -> int:
        committed_count = table.batch_size(batch)
        if committed_count is not None:
            log.info(
                "%s already has the %d rows of batch %s", table, committed_count, batch
            )
            return committed_count
        written_count = write(batch)
        log.info("Wrote %d rows to %s", written_count, table)
        return written_count

    for attempt in range(1, retry.attempts):
        try:
            return write_if_absent()
        except Exception as error:
            log.warning(
                "Write %d of %d to %s failed: %s", attempt, retry.attempts, table, error
            )
            sleep(retry.pause_seconds)
    return write_if_absent()


def append_rows(
    rows: DataFrame,
    table: StoredTable,
    batch: str | None = None,
    retry: Retry = Retry(),
) -> int:
    """Append all rows without checking for existing keys, and return the row count."""
    return _write_idempotently(
        table, lambda batch: table.append(rows, batch), batch, retry
    )


def load_new_rows(
    rows: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    batch: str | None = None,
    retry: Retry = Retry(),
    index: KeyIndex | None = None,
) -> int:
    """Insert the rows with new keys and return their count. Existing rows are never updated.

    A missing table is created, even if the input is empty. Null keys never match, so reloading the
    same input duplicates the null-key rows; a named ``batch``, however, is loaded at most once.
    Without a key ``index``, the table's entire key column is scanned.
    """

    def write(batch: str) -> int:
        if not table.exists():
            return table.append(rows, batch)
        existing_keys = index.stored_keys(rows) if index else table.read_keys(list(key))
        with _filter_new_rows(rows, existing_keys) as new_rows:
            return table.append(new_rows, batch)

    return _write_idempotently(table, write, batch, retry)


def replace_rows(
    rows: DataFrame,
    table: StoredTable,
    batch: str | None = None,
    retry: Retry = Retry(),
) -> int:
    """Overwrite the table and return its new row count."""
    return _write_idempotently(
        table, lambda batch: table.overwrite(rows, batch), batch, retry
    )


def merge_rows(
    rows: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    batch: str | None = None,
    retry: Retry = Retry(),
) -> int:
    """Upsert ``rows``, replacing all existing rows with matching keys; return the count written.

    Parquet tables rewrite only the files that contain a matching key, and supported databases
    replace only the matching rows. Other tables are overwritten in full.
    """
    incoming_keys = rows.select(*key)

    def write(batch: str) -> int:
        if not table.exists():
            return table.overwrite(rows, batch)
        if isinstance(table, JdbcTable) and table.compares_exactly():
            return table.replace_keys(rows, key, batch)
        files = (
            table.files_holding(incoming_keys)
            if isinstance(table, ParquetTable)
            else None
        )
        if files is None:
            existing_rows = table.read()
            rewrite = table.overwrite
        else:
            existing_rows = table.read_files(files)
            rewrite = partial(table.replace_files, files)
        with _filter_new_rows(existing_rows, incoming_keys) as unchanged_rows:
            return rewrite(unchanged_rows.unionByName(rows), batch)

    return _write_idempotently(table, write, batch, retry)
