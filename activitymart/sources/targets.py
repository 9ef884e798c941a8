"""Load target interfaces, implemented by the Parquet, catalog and JDBC backends."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class StoredTable(Protocol):
    """A target table. Each write is atomic and is recorded under its batch name."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def read_keys(self, key: list[str]) -> DataFrame: ...

    def batch_size(self, batch: str) -> int | None: ...

    def append(self, rows: DataFrame, batch: str) -> int: ...

    def overwrite(self, rows: DataFrame, batch: str) -> int: ...


class Warehouse(Protocol):
    """A set of target tables: a ``ParquetWarehouse``, ``CatalogWarehouse`` or ``JdbcWarehouse``."""

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> StoredTable:
        """Return the named table. A new table's layout may be optimized for loads by ``key``."""


@dataclass(frozen=True)
class RenamedTables:
    """A warehouse wrapper that maps logical table names to physical ones where they differ."""

    warehouse: Warehouse
    stored_names: Mapping[str, str]

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> StoredTable:
        return self.warehouse.table(self.stored_names.get(name, name), schema, key)
