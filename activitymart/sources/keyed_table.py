"""A Parquet table with one row per key, for frequent small upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from activitymart.operators.bloom import try_prefilter
from activitymart.operators.ranking import top_per_key
from activitymart.schema import LONG, struct
from activitymart.sources.parquet_table import ParquetTable


class KeyedTable:
    """A merge-on-read table: upserts append changed rows, and reads return the latest row per key.

    Upsert cost therefore scales with the size of the changes rather than the table. Once
    ``compact_after`` loads have accumulated, the next upsert compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 50,
    ):
        self.key = list(key)
        self._columns = schema.fieldNames()
        self._compact_after = compact_after
        versioned_schema = struct(schema, _version=LONG, _deleted=BooleanType())
        self._versions = ParquetTable(spark, path, versioned_schema)

    def exists(self) -> bool:
        return self._versions.exists()

    def batch_size(self, batch: str) -> int | None:
        """Return the batch's row count, or None if it has not been committed."""
        return self._versions.batch_size(batch)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table is new.

        ``matching`` contains some or all of the key columns and filters the read to those values
        before any shuffle.
        """
        loads = self._versions.current_loads()
        rows = self._versions.read_loads(loads)
        if matching is not None:
            prefiltered = try_prefilter(rows, matching)
            candidates = rows if prefiltered is None else prefiltered
            rows = candidates.join(matching.distinct(), matching.columns, "left_semi")
        if sum(load.rows > 0 for load in loads) > 1:
            rows = self._newest(rows)
        return rows.filter("not _deleted").select(self._columns)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by this batch, including any that have since been superseded."""
        versions = [
            load.number for load in self._versions.loads() if load.batch == batch
        ]
        rows = self._versions.read_batch(batch).filter(F.col("_version").isin(versions))
        return rows.filter("not _deleted").select(self._columns)

    def upsert(self, rows: DataFrame, batch: str, delete: Column | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete`` delete their key."""
        loads = self._versions.current_loads()
        changes = rows.select(
            *self._columns,
            F.lit(loads[-1].number + 1 if loads else 1).cast("long").alias("_version"),
            (F.lit(False) if delete is None else delete).alias("_deleted"),
        )
        if len(loads) < self._compact_after:
            self._versions.append(changes, batch)
        else:
            history = self._versions.read_loads(loads).unionByName(changes)
            self._versions.overwrite(
                self._newest(history).filter("not _deleted"), batch
            )

    def _newest(self, rows: DataFrame) -> DataFrame:
        # Each key has at most one row per load, and a window lets Spark prune unused columns.
        return top_per_key(rows, self.key, [F.desc("_version")], 1)
