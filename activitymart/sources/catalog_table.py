"""Spark catalog tables used as load targets, bucketed by their load key.

With bucketing, finding new rows shuffles only the incoming batch, regardless of batch or warehouse
size. This suits large, infrequent loads, since each load adds one file per bucket.

Rows are stored in the table ``<name>_loads``, with one partition per load. Loads are atomic because
the catalog registers a partition only after its write succeeds. An overwrite starts a new
generation of partitions, and the view ``<name>`` exposes the latest generation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from activitymart.sources.scratch import materialized

# Table property that stores the starting point for finding the latest generation.
_GENERATION_PROPERTY = "activitymart.generation"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _encode_batch_name(batch: str) -> str:
    return quote(batch, safe="")


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse in an existing catalog database. ``buckets`` sets new tables' bucket count."""

    spark: SparkSession
    database: str
    buckets: int = 1024

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> "CatalogTable":
        return CatalogTable(self, name, schema, key)


class CatalogTable:
    """A table in a ``CatalogWarehouse``. It is bucketed only if created with a ``key``."""

    def __init__(
        self,
        warehouse: CatalogWarehouse,
        name: str,
        schema: StructType,
        key: Sequence[str],
    ):
        self.spark = warehouse.spark
        self.schema = schema
        self._key = list(key)
        self._buckets = warehouse.buckets
        self._view = (
            f"{_quote_identifier(warehouse.database)}.{_quote_identifier(name)}"
        )
        self._table = f"{_quote_identifier(warehouse.database)}.{_quote_identifier(name + '_loads')}"

    def __str__(self) -> str:
        return self._view

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._table)

    def read(self) -> DataFrame:
        """Read all current rows. Raises an error if the table does not exist."""
        return self.spark.sql(self._rows_of(self._generation()))

    def read_keys(self, key: list[str]) -> DataFrame:
        """Read the key columns of all current rows."""
        return self.read().select(key)

    def batch_size(self, batch: str) -> int | None:
        """Return the batch's row count, or None if it has not been committed."""
        if not (
            self.exists()
            and self._has_partition(f"load_batch = '{_encode_batch_name(batch)}'")
        ):
            return None
        return (
            self.spark.table(self._table)
            .filter(F.col("load_batch") == _encode_batch_name(batch))
            .count()
        )

    def append(self, rows: DataFrame, batch: str) -> int:
        """Append the rows, creating the table if needed, and return the number written."""
        return self._write(rows, batch, self._generation())

    def overwrite(self, rows: DataFrame, batch: str) -> int:
        """Replace all rows and return the new row count. ``rows`` may derive from this table."""
        return self._write(rows, batch, self._generation() + 1)

    def _has_partition(self, spec: str) -> bool:
        return not self.spark.sql(
            f"SHOW PARTITIONS {self._table} PARTITION ({spec})"
        ).isEmpty()

    def _generation(self) -> int:
        """Return the latest generation without listing all loads, whose count is unbounded."""
        if not self.exists():
            return 0
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._table}").collect())
        generation = int(properties.get(_GENERATION_PROPERTY, 0))
        while self._has_partition(f"load_generation = {generation + 1}"):
            generation += 1
        return generation

    def _rows_of(self, generation: int) -> str:
        columns = ", ".join(map(_quote_identifier, self.schema.fieldNames()))
        return (
            f"SELECT {columns} FROM {self._table} WHERE load_generation = {generation}"
        )

    def _create(self) -> None:
        key = ", ".join(map(_quote_identifier, self._key))
        bucket_clause = (
            f"CLUSTERED BY ({key}) INTO {self._buckets} BUCKETS" if key else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._table} ({self.schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY (load_generation int, load_batch string) {bucket_clause}"
        )

    def _update_view(self) -> None:
        generation = self._generation()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view} AS {self._rows_of(generation)}"
        )
        self.spark.sql(
            f"ALTER TABLE {self._table} SET TBLPROPERTIES ('{_GENERATION_PROPERTY}' = {generation})"
        )

    def _write(self, rows: DataFrame, batch: str, generation: int) -> int:
        if not self.exists():
            self._create()
        # Update the view before the write too, so a name conflict fails the load before it commits
        # and a view left one generation behind by a crash is refreshed.
        self._update_view()
        # Overwriting the partition clears files left by a failed attempt. Materialize the rows
        # first, because Spark only allows the overwrite if they no longer depend on the table.
        with materialized(rows.select(self.schema.fieldNames()), self.spark) as staged:
            partition = f"load_generation = {generation}, load_batch = '{_encode_batch_name(batch)}'"
            self.spark.sql(
                f"INSERT OVERWRITE {self._table} PARTITION ({partition}) SELECT * FROM {{rows}}",
                rows=(
                    staged.repartition(self._buckets, *self._key)
                    if self._key
                    else staged
                ),
            )
            self._update_view()
            return staged.count()
