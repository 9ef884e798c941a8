"""A Parquet table with atomic writes.

``mode("append")`` can leave a partial batch behind when a job fails, and ``mode("overwrite")``
deletes the old rows before the new ones exist. Here each load is written to its own subfolder and
becomes visible only once its commit marker file exists::

    wh_post.parquet/
        load-00000001-overwrite-july-<id>/part-*.parquet
        _load-00000001-overwrite-july-<id>.1200-rows
        load-00000002-append-august-<id>/part-*.parquet     (no marker: never read)

A merge is a load that replaces the earlier files listed in its ``_replaces`` folder.

A table supports one writer at a time. Readers are never blocked, and each DataFrame is a snapshot
of the table at the time it was read.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from activitymart.operators.bloom import try_prefilter
from activitymart.operators.joins import union_all
from activitymart.sources import files
from activitymart.sources.scratch import write_with_metrics

_MARKER_PATTERN = re.compile(
    r"_(?P<folder>load-(?P<number>\d+)-(?P<mode>append|merge|overwrite)-(?P<batch>.*)-[0-9a-f]+)"
    r"\.(?P<rows>\d+)-rows"
)
# Source file identifiers that remain valid when the table is moved.
_FILE_NAME_EXPR = "_metadata.file_name"
_PARTITION_FILE_PATH_EXPR = (
    "regexp_extract(_metadata.file_path, '(/[^/=]*+=[^/]*+)+/[^/]*+$', 0)"
)
# Maximum number of files that merges may replace before a full table rewrite.
MAX_REPLACED_FILES = 10_000


@dataclass(frozen=True, order=True)
class Load:
    """A committed write. ``batch`` is the batch name supplied by the writer."""

    number: int
    mode: str
    batch: str
    folder: str
    rows: int

    @classmethod
    def from_marker(cls, name: str) -> "Load":
        match = _MARKER_PATTERN.fullmatch(name)
        return cls(
            number=int(match["number"]),
            mode=match["mode"],
            batch=unquote(match["batch"]),
            folder=match["folder"],
            rows=int(match["rows"]),
        )

    @property
    def overwrites(self) -> bool:
        return self.mode == "overwrite"


class ParquetTable:
    """A table at ``path``. Any plain Parquet there, partitioned or not, is its initial data."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def __str__(self) -> str:
        return self.path

    def loads(self, batch: str | None = None) -> list[Load]:
        """Return committed loads, oldest first, optionally filtered by batch name."""
        pattern = (
            "_load-*-rows"
            if batch is None
            else f"_load-*-{quote(batch, safe='')}-*-rows"
        )
        committed = map(Load.from_marker, files.names(self.spark, self.path, pattern))
        return sorted(load for load in committed if batch in (None, load.batch))

    def current_loads(self) -> list[Load]:
        """Return the loads in the current snapshot: the last overwrite and all later loads."""
        loads = self.loads()
        start = max(
            (index for index, load in enumerate(loads) if load.overwrites), default=0
        )
        return loads[start:]

    def superseded_folders(self) -> list[str]:
        """Return folders of overwritten loads, which can be purged once no reader needs them."""
        current = set(self.current_loads())
        folders = (
            f"{self.path}/{load.folder}" for load in self.loads() if load not in current
        )
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def exists(self) -> bool:
        """Return whether the table has been created. Raises if the location is unreadable."""
        return files.is_file(self.spark, self.path) or any(
            _MARKER_PATTERN.fullmatch(name) or not name.startswith(("load-", "_", "."))
            for name in files.names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises if the table does not exist."""
        loads = self.current_loads()
        if any(load.mode == "merge" for load in loads):
            return self._located(loads).drop("_file")
        return union_all(
            df.select(self.schema.fieldNames()) for df, _ in self._scans(loads)
        )

    def _scans(self, loads: list[Load]) -> Iterator[tuple[DataFrame, str]]:
        """Yield (DataFrame, source file expression) pairs for the plain files and the loads."""
        if not (loads and loads[0].overwrites):
            reader = self.spark.read.schema(self.schema)
            # Glob the partition folders, or Spark would treat load folders as malformed partitions.
            if files.names(self.spark, self.path, "*=*"):
                partitions = reader.option("basePath", self.path).parquet(
                    f"{self.path}/*=*"
                )
                yield partitions, _PARTITION_FILE_PATH_EXPR
            else:
                yield reader.parquet(self.path), _FILE_NAME_EXPR
        if loads:
            yield self.read_loads(loads), _FILE_NAME_EXPR

    def _replaced_files(self, loads: list[Load]) -> list[str]:
        merges = [load for load in loads if load.mode == "merge"]
        manifests = [f"{self.path}/{load.folder}/_replaces/part-*" for load in merges]
        return (
            [file for (file,) in self.spark.read.text(manifests).collect()]
            if manifests
            else []
        )

    def _located(self, loads: list[Load]) -> DataFrame:
        """Read current rows with their source ``_file``. Filtering on that column prunes files."""
        df = union_all(
            scan_df.select(*self.schema.fieldNames(), F.expr(file_expr).alias("_file"))
            for scan_df, file_expr in self._scans(loads)
        )
        return df.filter(~F.col("_file").isin(self._replaced_files(loads)))

    def files_holding(self, keys: DataFrame) -> list[str] | None:
        """Return the files containing any of ``keys``, or None if over the replaced file limit."""
        loads = self.current_loads()
        limit = MAX_REPLACED_FILES - len(self._replaced_files(loads))
        file_keys = self._located(loads).select(*keys.columns, "_file")
        prefiltered = try_prefilter(file_keys, keys)
        matching = (file_keys if prefiltered is None else prefiltered).join(
            keys, keys.columns, "left_semi"
        )
        matched_files = [
            file for (file,) in matching.select("_file").distinct().take(limit + 1)
        ]
        return matched_files if len(matched_files) <= limit else None

    def read_files(self, file_names: list[str]) -> DataFrame:
        """Read the given files, as returned by ``files_holding``."""
        return (
            self._located(self.current_loads())
            .filter(F.col("_file").isin(file_names))
            .drop("_file")
        )

    def read_keys(self, key: list[str]) -> DataFrame:
        """Read only the key columns."""
        return self.read().select(key)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written under the given batch name."""
        return self.read_loads(self.loads(batch))

    def read_loads(self, loads: list[Load]) -> DataFrame:
        """Read the given loads as originally written."""
        folders = [f"{self.path}/{load.folder}" for load in loads if load.rows]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def batch_size(self, batch: str) -> int | None:
        """Return the batch's row count, or None if it has not been committed."""
        return next((load.rows for load in self.loads(batch)), None)

    def append(self, rows: DataFrame, batch: str) -> int:
        """Append ``rows``, creating the table if needed, and return the number written."""
        return self._write(rows, "append", batch)

    def overwrite(self, rows: DataFrame, batch: str) -> int:
        """Overwrite the table and return the new row count. ``rows`` may derive from this table."""
        return self._write(rows, "overwrite", batch)

    def replace_files(
        self, replaced_files: Sequence[str], rows: DataFrame, batch: str
    ) -> int:
        """Replace files found by ``files_holding`` with ``rows`` and return the row count."""
        return self._write(
            rows, "merge" if replaced_files else "append", batch, replaced_files
        )

    def _write(
        self, rows: DataFrame, mode: str, batch: str, replaced_files: Sequence[str] = ()
    ) -> int:
        load_number = max((load.number for load in self.loads()), default=0) + 1
        if load_number == 1 and not self.exists():
            mode = "overwrite"
        prefix = f"load-{load_number:08d}-{mode}-{quote(batch, safe='')}"
        folder = files.TempFolder(self.spark, self.path, prefix)
        try:
            count = write_with_metrics(
                rows.select(self.schema.fieldNames()), folder.path
            )["rows"]
            if replaced_files:
                manifest = self.spark.range(1, numPartitions=1).select(
                    F.lit("\n".join(replaced_files))
                )
                manifest.write.text(f"{folder.path}/_replaces")
        except Exception:
            folder.remove()
            raise
        if count == 0 and mode == "append":
            folder.remove()
        files.touch(self.spark, f"{self.path}/_{folder.name}.{count}-rows")
        return count


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse that stores each table as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}.parquet", schema)
