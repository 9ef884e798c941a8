"""Test loads into Parquet, the Spark catalog and a relational database, including write failures.

The database is the embedded Derby bundled with Spark, which runs in the test process.
"""

import shutil
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from activitymart.operators import incremental
from activitymart.operators.incremental import (
    Retry,
    append_rows,
    load_new_rows,
    merge_rows,
    replace_rows,
)
from activitymart.plans.dimensions import build_calendar_rows
from activitymart.plans.upkeep import compact_comments
from activitymart.schema import CALENDAR, COMMENT, INT, POST, TEXT, struct
from activitymart.sources import parquet_table
from activitymart.sources.catalog_table import CatalogWarehouse
from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.parquet_table import ParquetTable
from activitymart.sources.tables import write_table
from tests.support import (
    assert_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
    settings,
    write_rows,
)

ITEM_SCHEMA = struct(id=TEXT, n=INT)
NO_RETRY = Retry(attempts=1)
DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def items(spark, *rows):
    return spark.createDataFrame(list(rows), ITEM_SCHEMA).coalesce(2)


def create_partially_failing_df(spark):
    """Create a DataFrame whose last partition fails, possibly after the others are written."""
    failing_col = F.when(F.col("id") < 39, F.col("id")).otherwise(
        F.raise_error(F.lit("disk lost"))
    )
    return (
        spark.range(40, numPartitions=4)
        .select("id", failing_col.alias("n"))
        .to(ITEM_SCHEMA)
    )


def create_catalog_warehouse(spark) -> CatalogWarehouse:
    database = f"mart_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return CatalogWarehouse(spark, database, buckets=8)


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    delays = []
    monkeypatch.setattr(incremental, "sleep", delays.append)
    return delays


def test_load_by_date_scans_batch_and_target_once(spark, tmp_path, monkeypatch):
    def create_calendar_df(start_day: int, end_day: int):
        minutes = spark.range(start_day * 1440, end_day * 1440, numPartitions=1)
        timestamp_expr = "timestampadd(minute, id, timestamp_ntz '2024-07-01')"
        return build_calendar_rows(minutes.selectExpr(f"{timestamp_expr} as datetime"))

    null_dates_df = create_df(spark, "wh_calendar", [{}, {}])
    new_df = (
        create_calendar_df(5, 7).union(create_calendar_df(6, 7)).union(null_dates_df)
    )
    batch_df = write_table(
        create_calendar_df(2, 5).union(new_df), str(tmp_path / "batch")
    )
    table = ParquetTable(spark, str(tmp_path / "target"), CALENDAR.schema)
    append_rows(create_calendar_df(0, 5).union(null_dates_df), table)
    plans, original_append = [], table.append

    def capture_plan_and_append(df, batch_id):
        plans.append(physical_plan(df))
        return original_append(df, batch_id)

    monkeypatch.setattr(table, "append", capture_plan_and_append)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        load_new_rows(batch_df, table, ["date"], "next")
    assert_rows(table.read_batch("next"), collect_sorted_rows(new_df))
    (plan,) = plans
    assert plan.count("FileScan") == 2 and "hashpartitioning" not in plan


def test_corrupt_table_is_not_treated_as_missing(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("made-up damage, not Parquet")
    table = ParquetTable(spark, str(tmp_path), ITEM_SCHEMA)
    with pytest.raises(Exception, match="part-0.parquet"):
        load_new_rows(items(spark, ("a", 1)), table, ["id"], retry=NO_RETRY)
    assert table.loads() == []


def test_catalog_load_shuffles_only_incoming_batch(spark, as_if_large):
    table = create_catalog_warehouse(spark).table("items", ITEM_SCHEMA, ["id"])
    append_rows(items(spark, ("a", 1)), table)
    plans = []

    def capture_plan(df, batch_id):
        plans.append(physical_plan(df))
        return 0

    table.append = capture_plan
    load_new_rows(items(spark, ("a", 2), ("b", 2)), table, ["id"])
    assert "Bucketed: true" in plans[0] and plans[0].count("Exchange") == 1


def test_catalog_view_returns_current_rows(spark):
    catalog = create_catalog_warehouse(spark)
    table = catalog.table("items", ITEM_SCHEMA, ["id"])
    append_rows(items(spark, ("a", 1), ("b", 1)), table)
    merge_rows(items(spark, ("a", 2)), table, ["id"])
    append_rows(items(spark, ("c", 3)), table)
    assert_rows(
        spark.table(f"{catalog.database}.items"), [("a", 2), ("b", 1), ("c", 3)]
    )


def test_catalog_overwrite_persists_if_interrupted_before_view_update(
    spark, monkeypatch
):
    catalog = create_catalog_warehouse(spark)
    table = catalog.table("items", ITEM_SCHEMA, ["id"])
    replace_rows(items(spark, ("a", 1)), table)
    with monkeypatch.context() as patch:
        patch.setattr(table, "_update_view", lambda: None)
        replace_rows(items(spark, ("b", 2)), table)
    assert_rows(table.read(), [("b", 2)])
    append_rows(items(spark, ("c", 3)), table)
    assert_rows(spark.table(f"{catalog.database}.items"), [("b", 2), ("c", 3)])


def test_uncommitted_catalog_files_are_ignored_and_removed(spark):
    catalog = create_catalog_warehouse(spark)
    table = catalog.table("items", ITEM_SCHEMA, ["id"])
    append_rows(items(spark, ("a", 1)), table)
    location = spark.catalog.getDatabase(catalog.database).locationUri
    items(spark, ("b", 0)).write.parquet(
        f"{location}/items_loads/load_generation=0/load_batch=cut"
    )
    assert load_new_rows(items(spark, ("b", 2)), table, ["id"], batch="cut") == 1
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_load_preserves_existing_files_and_ignores_uncommitted_loads(spark, tmp_path):
    write_rows(tmp_path / "old.parquet", "wh_post", [{"post_id": "old"}])
    write_rows(
        tmp_path / "load-00000001-append-dead-0/part.parquet",
        "wh_post",
        [{"post_id": "a"}],
    )
    original_bytes = (tmp_path / "old.parquet").read_bytes()
    table = ParquetTable(spark, str(tmp_path), POST.schema)
    batch_df = create_df(spark, "wh_post", [{"post_id": "old"}, {"post_id": "a"}])
    assert [load_new_rows(batch_df, table, ["post_id"]) for _ in range(2)] == [1, 0]
    assert_rows(table.read_keys(["post_id"]), [("old",), ("a",)])
    assert (tmp_path / "old.parquet").read_bytes() == original_bytes
    assert len(list(tmp_path.glob("load-*"))) == 2


def test_keyed_table_keeps_latest_row_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ["id"], compact_after=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), ("b", 0), ("c", 1)],
        [("d", 1)],
        [("b", 5)],
    ]
    latest_by_key = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(items(spark, *rows), str(batch_id), delete=F.col("n") == 0)
        latest_by_key.update(rows)
        assert_rows(table.read(), [row for row in latest_by_key.items() if row[1]])
    assert_rows(table.read_batch("2"), [("d", 1)])
    assert_rows(
        table.read(matching=items(spark, ("a", 0), ("a", 0)).select("id")), [("a", 2)]
    )


def test_partitioned_table_supports_loads_and_merges(spark, tmp_path):
    def create_comments_df(*ids: str, text: str = "first"):
        timestamps = {"a": datetime(2024, 3, 1), "b": datetime(2024, 4, 1)}
        rows = [
            dict(comment_id=i, comment_text=text, comment_timestamp=timestamps.get(i))
            for i in ids
        ]
        return create_df(spark, "wh_comment", rows)

    compact_comments(create_comments_df("a", "a", "b", "c").coalesce(1), str(tmp_path))
    table = ParquetTable(spark, str(tmp_path), COMMENT.schema)
    key_columns = [COMMENT.key]
    assert load_new_rows(create_comments_df("a", "d"), table, key_columns) == 1
    assert load_new_rows(create_comments_df("c", "d", "e"), table, key_columns) == 1
    assert merge_rows(create_comments_df("b", text="edited"), table, key_columns) == 1
    assert table.read().columns == COMMENT.columns
    assert_rows(
        table.read(),
        collect_sorted_rows(
            create_comments_df(*"acde").union(create_comments_df("b", text="edited"))
        ),
    )


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path, as_if_large):
    existing_df = spark.range(400, numPartitions=8).selectExpr(
        "string(id) as id", "0 as n"
    )
    table = ParquetTable(spark, str(tmp_path / "odd näme"), ITEM_SCHEMA)
    append_rows(existing_df, table)
    assert merge_rows(items(spark, ("7", 1)), table, ["id"]) == 50
    assert (
        merge_rows(items(spark, ("7", 2), ("399", 2), ("new", 2)), table, ["id"]) == 52
    )
    assert merge_rows(items(spark, ("newer", 3)), table, ["id"]) == 1
    expected = dict(collect_sorted_rows(existing_df)) | {
        "7": 2,
        "399": 2,
        "new": 2,
        "newer": 3,
    }
    assert_rows(table.read(), expected.items())

    backup_path = shutil.copytree(
        tmp_path / "odd näme", tmp_path / "backup" / "other name"
    )
    assert_rows(
        ParquetTable(spark, str(backup_path), ITEM_SCHEMA).read(), expected.items()
    )


def test_merge_rewrites_table_when_replaced_file_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "MAX_REPLACED_FILES", 1)
    table = ParquetTable(spark, str(tmp_path), ITEM_SCHEMA)
    append_rows(
        spark.range(3, numPartitions=3).selectExpr("string(id) as id", "0 as n"), table
    )
    assert [merge_rows(items(spark, (key, 1)), table, ["id"]) for key in "01"] == [1, 3]
    assert_rows(table.read(), [("0", 1), ("1", 1), ("2", 0)])
