"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from activitymart.graph.components import EDGES_PER_TASK
from activitymart.operators.joins import HOT_KEY_SAMPLE
from activitymart.schema import TABLE_SCHEMAS

# Spark config that forces small test tables through the code paths for large, skewed data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_SAMPLE: "1.0",
    EDGES_PER_TASK: "10",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with a table's declared schema; missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to a data directory and return its path; unspecified tables are empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def create_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a table's declared schema; missing fields are null."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    return spark.createDataFrame(table, TABLE_SCHEMAS[table_name])


def query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(_to_hashable(item) for item in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_to_hashable(item) for item in value)
    return value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by their non-float values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(_to_hashable(row) for row in table.to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual, expected = collect_sorted_rows(result), sort_rows(
        map(_to_hashable, expected)
    )
    rows_match = len(actual) == len(expected) and all(
        len(actual_row) == len(expected_row)
        and all(map(_is_close, actual_row, expected_row))
        for actual_row, expected_row in zip(actual, expected)
    )
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        rows_match
    ), f"unexpected: {list(unexpected)[:5]}\nmissing: {list(missing)[:5]}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, non-nested types and rows match a DuckDB query on the same data."""
    actual = result.toArrow()
    expected = query(folder, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_rows(actual, collect_sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``, with untruncated scan metadata."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Return the formatted plan of an already collected DataFrame, including shuffle sizes."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
