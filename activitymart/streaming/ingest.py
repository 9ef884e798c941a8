"""Streaming ingestion: parse JSON Lines, load the warehouse and monitor data quality."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_instant, to_whole_number
from activitymart.functions.counts import list_length
from activitymart.operators.concurrency import map_concurrently
from activitymart.operators.incremental import append_rows, load_new_rows
from activitymart.operators.joins import union_all
from activitymart.plans.dimensions import comment_dim
from activitymart.plans.flatten import unnest_posts
from activitymart.plans.transform import build_table
from activitymart.schema import COMMENT, STAR_TABLES, StarTable
from activitymart.sources.exports import ACCEPTED, parse_lines
from activitymart.sources.key_index import KeyIndex
from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.parquet_table import ParquetTable, ParquetWarehouse
from activitymart.sources.scratch import materialized
from activitymart.sources.tables import (
    COPY_BATCH,
    copy_tables,
    read_table,
    create_scratch_warehouse,
)
from activitymart.sources.targets import StoredTable, Warehouse
from activitymart.streaming.feeds import (
    REPLAY_BATCHES,
    replay_in_batches,
    replay,
    create_replay_settings,
)
from activitymart.streaming.runner import RunningStream, StreamSettings, cached, start

log = logging.getLogger(__name__)


def _extract_posts(parsed_df: DataFrame) -> DataFrame:
    columns = (
        "line_id",
        "post_number",
        "user_id",
        "post_id",
        "post_text",
        "no_post_shares",
    )
    return unnest_posts(
        parsed_df, *columns, "post_timestamp", "post_comments", "post_tags"
    ).select(
        *columns,
        "post_timestamp",
        list_length("post_comments").alias("comments_count"),
        list_length("post_tags").alias("tags_count"),
    )


def _select_corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    corrupt_df = parsed_df.filter(F.col("status") != ACCEPTED)
    return corrupt_df.select("line_id", "exported_at", "status", "corrupt_text")


def ingest_posts(lines: DataFrame, settings: StreamSettings) -> RunningStream:
    """Append each line's posts to ``posts``, and corrupt lines to ``quarantine``.

    Lines are deduplicated by id with no watermark, so redeliveries are dropped however late.
    """
    spark = lines.sparkSession
    parsed_df = parse_lines(lines.dropDuplicates(["line_id"]))
    posts = ParquetTable(
        spark, settings.path("posts"), _extract_posts(parsed_df).schema
    )
    quarantine = ParquetTable(
        spark, settings.path("quarantine"), _select_corrupt_lines(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            append_rows(_select_corrupt_lines(batch_df), quarantine, batch_name)
            append_rows(_extract_posts(batch_df), posts, batch_name)

    return start(parsed_df, settings, posts, write_batch)


def _make_batch_loader(
    target: StoredTable, table: StarTable, settings: StreamSettings
) -> Callable[[DataFrame, str], int]:
    """Return an insert-only batch loader. For Parquet targets, batches share one key index."""
    is_parquet = isinstance(target, ParquetTable)
    index = (
        KeyIndex(target, table.key, settings.index_bucket_keys) if is_parquet else None
    )
    return lambda batch_df, batch_name: load_new_rows(
        batch_df, target, [table.key], batch_name, index=index
    )


def _get_target_table(
    warehouse: Warehouse, table: StarTable, names: Mapping[str, str] | None
) -> StoredTable:
    return warehouse.table(table.stored_name(names), table.schema, [table.key])


def load_comments(
    records: DataFrame,
    settings: StreamSettings,
    warehouse: Warehouse,
    targets: Mapping[str, str] | None = None,
) -> RunningStream:
    """Append one row per comment id that is not yet in the warehouse's comment table.

    Comments are deduplicated against the target table, so the stream is stateless and accounts
    for rows that batch loads added while it was stopped.
    """
    table = _get_target_table(warehouse, COMMENT, targets)
    load_batch = _make_batch_loader(table, COMMENT, settings)

    def write_batch(comments_df: DataFrame, batch_name: str) -> None:
        with materialized(
            comments_df.dropDuplicates([COMMENT.key]), records.sparkSession
        ) as staged_df:
            load_batch(staged_df, batch_name)

    return start(comment_dim(records), settings, table, write_batch)


def load_star(
    lines: DataFrame,
    settings: StreamSettings,
    warehouse: Warehouse,
    targets: Mapping[str, str] | None = None,
) -> RunningStream:
    """Load each batch into the five star schema tables; append corrupt lines to ``quarantine``.

    The load is insert-only: a key gets all its rows from the first batch that contains it and none
    from later batches, as with scheduled loads of the same lines. Batch boundaries therefore affect
    which versions of a key are stored, but never which keys. Redelivered lines are dropped, so
    their rows with a null load key are not inserted twice.
    """
    spark = lines.sparkSession
    parsed_df = parse_lines(lines.dropDuplicates(["line_id"]))
    quarantine = ParquetTable(
        spark, settings.path("quarantine"), _select_corrupt_lines(parsed_df).schema
    )
    loaders = {
        table: _make_batch_loader(
            _get_target_table(warehouse, table, targets), table, settings
        )
        for table in STAR_TABLES
    }

    def load_table(records: DataFrame, batch_name: str, table: StarTable) -> None:
        with materialized(build_table(records, table)) as staged_df:
            loaders[table](staged_df, batch_name)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with materialized(batch_df, spark) as materialized_df:
            records = materialized_df.filter(F.col("status") == ACCEPTED)
            map_concurrently(
                spark, partial(load_table, records, batch_name), STAR_TABLES
            )
            append_rows(_select_corrupt_lines(materialized_df), quarantine, batch_name)

    return start(parsed_df, settings, quarantine, write_batch)


def _build_rule_checks() -> dict[str, tuple[Column, Column]]:
    """Map each rule name to its per-record (checked count, violation count) expressions."""

    def check_record(is_violation: Column) -> tuple[Column, Column]:
        return F.lit(1), F.when(is_violation, 1).otherwise(0)

    def check_elements(array_col: Column | str, is_violation) -> tuple[Column, Column]:
        return list_length(array_col), list_length(F.filter(array_col, is_violation))

    def has_negative_count(post: Column) -> Column:
        return F.least(post["shares"], F.array_min(F.map_values(post["reactions"]))) < 0

    def has_invalid_timestamp(comment: Column) -> Column:
        return F.isnull(to_instant(comment["timestamp"]))

    comments = F.flatten(F.array_compact("posts.comments"))
    return {
        "null_user_id": check_record(F.isnull("user_id")),
        "null_username": check_record(F.isnull("username")),
        "negative_age": check_record(to_whole_number("age") < 0),
        "null_post_id": check_elements("posts.post_id", F.isnull),
        "null_post_text": check_elements("posts.post_text", F.isnull),
        "negative_counts": check_elements("posts", has_negative_count),
        "null_commenter": check_elements(
            comments, lambda comment: F.isnull(comment["user_id"])
        ),
        "null_comment_time": check_elements(comments, has_invalid_timestamp),
    }


def daily_rule_counts(records: DataFrame) -> DataFrame:
    """Count checks and violations per export date and rule. Accepts streaming or batch input."""
    checks = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            checked.alias("checked"),
            violations.alias("broken"),
        )
        for rule, (checked, violations) in _build_rule_checks().items()
    ]
    return (
        records.select(
            F.to_date("exported_at").alias("export_date"), F.inline(F.array(*checks))
        )
        .groupBy("export_date", "rule_name")
        .agg(F.sum("checked").alias("checked"), F.sum("broken").alias("violations"))
    )


def monitor_quality(records: DataFrame, settings: StreamSettings) -> RunningStream:
    """Upsert ``daily_rule_counts`` into ``quality`` and log a warning for each violated rule."""
    counts_df = daily_rule_counts(records)
    key_columns = ["export_date", "rule_name"]
    table = KeyedTable(
        records.sparkSession, settings.path("quality"), counts_df.schema, key_columns
    )

    def write_batch(updates_df: DataFrame, batch_name: str) -> None:
        with cached(updates_df):
            rule_totals = (
                updates_df.groupBy("rule_name").sum("violations", "checked").collect()
            )
            for rule, violations, checked in rule_totals:
                if violations:
                    log.warning(
                        "%s: %d of %d on the days just updated",
                        rule,
                        violations,
                        checked,
                    )
            table.upsert(updates_df, batch_name)

    return start(counts_df, settings, table, write_batch, "update")


def _read_streamed_rows(warehouse: ParquetWarehouse, table: StarTable) -> DataFrame:
    target = warehouse.table(table.warehouse_name, table.schema)
    return target.read_loads(
        [load for load in target.loads() if load.batch != COPY_BATCH]
    )


def stream_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``export_lines`` and return the flattened posts, ignoring redelivered lines."""
    return replay(spark, folder, ingest_posts, "export_lines")


def stream_load_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``user_records`` into a copy of the comment table and return the appended rows."""
    warehouse = create_scratch_warehouse(spark)
    copy_tables(spark, folder, warehouse, [COMMENT])
    replay(spark, folder, partial(load_comments, warehouse=warehouse), "user_records")
    return _read_streamed_rows(warehouse, COMMENT)


def _split_by_line_id(lines: DataFrame) -> list[DataFrame]:
    """Split lines into equal-width id ranges, so batches do not depend on the file layout."""
    min_id, max_id = lines.select(
        *(F.zeroifnull(agg_fn("line_id")) for agg_fn in (F.min, F.max))
    ).first()
    width = (max_id - min_id) // REPLAY_BATCHES + 1
    bounds = [*range(min_id, max_id + 1, width), max_id + 1]
    return [
        lines.filter(lines.line_id.between(lower, upper - 1))
        for lower, upper in pairwise(bounds)
    ]


def stream_load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``export_lines`` into a warehouse copy and count inserted rows per table and key."""
    lines = read_table(spark, folder, "export_lines")
    warehouse = create_scratch_warehouse(spark)
    settings = create_replay_settings(lines)
    copy_tables(spark, folder, warehouse)
    for stream_df in replay_in_batches(_split_by_line_id(lines), "export_lines"):
        load_star(stream_df, settings, warehouse).wait()
    inserted_key_dfs = (
        _read_streamed_rows(warehouse, table).selectExpr(
            f"'{table.name}' as table_name", f"string({table.key}) as key_value"
        )
        for table in STAR_TABLES
    )
    by_key = union_all(inserted_key_dfs).groupBy("table_name", "key_value")
    return by_key.agg(F.count("*").alias("stored_rows"))


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``user_records`` and count null and negative-value violations per export date."""
    return replay(spark, folder, monitor_quality, "user_records")
