"""Read and write the feeds and warehouse tables stored in a data folder as ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from activitymart.operators.concurrency import map_concurrently
from activitymart.schema import (
    RECORDS_WITHOUT_COMMENT_TEXT,
    STAR_TABLES,
    TABLE_SCHEMAS,
    StarTable,
)
from activitymart.sources.parquet_table import ParquetWarehouse
from activitymart.sources.scratch import scratch_folder
from activitymart.sources.targets import StoredTable, Warehouse

# Batch name for the initial rows of a table copied for a trial load.
COPY_BATCH = "copy"


def get_stored_table(
    spark: SparkSession,
    folder: str | Warehouse,
    name: str,
    schema: StructType | None = None,
) -> StoredTable:
    """Return the named table from a data folder or a ``Warehouse``."""
    warehouse = ParquetWarehouse(spark, folder) if isinstance(folder, str) else folder
    return warehouse.table(name, schema or TABLE_SCHEMAS[name])


def read_table(
    spark: SparkSession,
    folder: str | Warehouse,
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a plain Parquet or load-managed table with its declared schema or a subset of it."""
    return get_stored_table(spark, folder, name, schema).read()


def read_tables(
    spark: SparkSession, folder: str | Warehouse, *names: str
) -> list[DataFrame]:
    """Read the named tables from one folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_without_comment_text(
    spark: SparkSession, folder: str | Warehouse
) -> DataFrame:
    """Read ``user_records`` with each comment pruned to its author and timestamp."""
    return read_table(spark, folder, "user_records", RECORDS_WITHOUT_COMMENT_TEXT)


def create_views(spark: SparkSession, folder: str | Warehouse) -> list[str]:
    """Register the folder's existing tables as temporary views and return their names."""
    names = [
        name for name in TABLE_SCHEMAS if get_stored_table(spark, folder, name).exists()
    ]
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return names


def write_table(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back.

    Setting the number of output ``files`` triggers a shuffle; by default partitioning is unchanged.
    """
    (df.repartition(files) if files else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_column: str, keep_others: bool = False
) -> DataFrame:
    """Like ``write_table``, but partitioned by ``partition_column`` in a single pass.

    With ``keep_others``, only partitions present in ``df`` are replaced (dynamic overwrite).
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty scratch warehouse to test a load without modifying the real one."""
    return ParquetWarehouse(spark, scratch_folder(spark, "warehouse"))


def copy_table_to_scratch(
    spark: SparkSession, folder: str, name: str, warehouse: Warehouse | None = None
) -> StoredTable:
    """Copy a table into ``warehouse`` for a trial load. Defaults to a new scratch warehouse."""
    target = (warehouse or create_scratch_warehouse(spark)).table(
        name, TABLE_SCHEMAS[name]
    )
    if target.exists():
        raise ValueError(f"A trial needs an empty warehouse, but {target} exists.")
    target.append(read_table(spark, folder, name), COPY_BATCH)
    return target


def copy_tables(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    tables: Iterable[StarTable] = STAR_TABLES,
) -> None:
    """Copy the folder's warehouse tables concurrently into an empty warehouse for a trial load."""
    names = [table.warehouse_name for table in tables]
    map_concurrently(
        spark, lambda name: copy_table_to_scratch(spark, folder, name, warehouse), names
    )
