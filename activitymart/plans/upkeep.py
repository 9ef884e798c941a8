"""Maintenance jobs that fix calendar gaps, duplicates and invalid counts from insert-only loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.times import month_label
from activitymart.operators.concurrency import run_concurrently
from activitymart.operators.copies import replicate_rows
from activitymart.operators.incremental import Retry, load_new_rows
from activitymart.operators.joins import union_all
from activitymart.plans.dimensions import build_calendar_rows, get_distinct_timestamps
from activitymart.schema import CALENDAR, ENGAGEMENT
from activitymart.sources.scratch import materialize, materialized, scratch_folder
from activitymart.sources.tables import (
    read_table,
    read_tables,
    copy_table_to_scratch,
    write_partitioned,
    write_table,
)
from activitymart.sources.targets import StoredTable


def fill_calendar(
    facts: DataFrame,
    comments: DataFrame,
    calendar: StoredTable,
    batch: str | None = None,
    retry: Retry = Retry(),
) -> int:
    """Append fact and comment timestamps missing from the calendar and return the number added."""
    with materialized(get_distinct_timestamps(facts, comments).dropna()) as timestamps:
        return load_new_rows(
            build_calendar_rows(timestamps), calendar, ["datetime"], batch, retry
        )


def _with_month_key(comments: DataFrame) -> DataFrame:
    month_key = F.ifnull(month_label("comment_timestamp"), F.lit("unknown"))
    return comments.withColumn("month_key", month_key)


def compact_comments(comments: DataFrame, path: str) -> DataFrame:
    """Drop exact duplicates and rewrite the comments to ``path``, partitioned by month.

    Only partitions present in the input are overwritten, so recent months can be compacted on their
    own. Rebalancing by month evens out file sizes: a large month is split across tasks, and a small
    one does not produce thousands of small files.
    """
    distinct_rows = _with_month_key(comments.distinct()).hint("rebalance", "month_key")
    return write_partitioned(distinct_rows, path, "month_key", keep_others=True)


def separate_invalid_facts(
    facts: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write the clean and quarantine tables, and return each duplicated or invalid row once.

    The clean table holds the deduplicated rows with no negative counts. All other rows, including
    duplicates, are quarantined with their ``reason`` and ``negative_columns``, so the two tables
    together account for every input row.
    """
    checks = [
        f"if({name} < 0, '{name}', null)"
        for name in sorted(ENGAGEMENT.rules.non_negative)
    ]
    checked = materialize(
        facts.groupBy(facts.columns)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*", f"array_compact(array({', '.join(checks)})) as negative_columns"
        )
    )
    has_negative = F.size("negative_columns") > 0
    violations = checked.filter(has_negative | (checked.copies > 1))
    quarantine_counts = violations.select(
        *facts.columns,
        F.when(has_negative, "negative_count")
        .otherwise("repeated_row")
        .alias("reason"),
        "negative_columns",
        F.when(has_negative, checked.copies)
        .otherwise(checked.copies - 1)
        .alias("copy"),
    )
    quarantined = replicate_rows(quarantine_counts, "copy").drop("copy")
    run_concurrently(
        facts.sparkSession,
        lambda: write_table(
            checked.filter(~has_negative).select(facts.columns), clean_path
        ),
        lambda: write_table(quarantined, quarantine_path),
    )
    return violations


def backfill_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a calendar copy with timestamps skipped by date-keyed loads; return the new rows."""
    facts, comments = read_tables(spark, folder, "wh_engagement", "wh_comment")
    calendar = copy_table_to_scratch(spark, folder, CALENDAR.warehouse_name)
    fill_calendar(facts, comments, calendar, batch="backfill")
    return calendar.read_batch("backfill")


def compact_comment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the comment table into scratch space and compare each month before and after."""
    comments = read_table(spark, folder, "wh_comment")
    compacted = compact_comments(comments, scratch_folder(spark, "compacted"))
    original = _with_month_key(comments).select(
        "month_key", F.lit(True).alias("before")
    )
    return (
        union_all([original, compacted])
        .groupBy("month_key")
        .agg(
            F.count("before").alias("rows_before"),
            F.count_if(F.isnull("before")).alias("rows_after"),
            F.count_distinct("comment_id").alias("comment_ids"),
            F.min("comment_timestamp").alias("first_at"),
            F.max("comment_timestamp").alias("last_at"),
        )
    )


def quarantine_invalid_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine duplicate fact rows and rows with negative counts, and return the violations."""
    facts = read_table(spark, folder, "wh_engagement")
    output = scratch_folder(spark, "checked")
    return separate_invalid_facts(facts, f"{output}/clean", f"{output}/quarantine")
