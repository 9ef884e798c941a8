"""Data quality audits: data dropped or nulled by the transform, and warehouse inconsistencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_instant, to_whole_number
from activitymart.functions.counts import list_length
from activitymart.functions.times import month_start
from activitymart.operators.joins import lookup_join, union_all
from activitymart.operators.quality import count_copies
from activitymart.plans.fact import MISSING_KEY_CONDITIONS, UNENGAGED_CONDITIONS
from activitymart.plans.flatten import unnest_posts
from activitymart.plans.transform import build_from_folder
from activitymart.schema import (
    COMMENT,
    ENGAGEMENT,
    POST,
    REACTION_KINDS,
    STAR_TABLES,
    USER,
)
from activitymart.sources.tables import (
    read_table,
    read_tables,
    read_without_comment_text,
)


def summarize_reaction_kinds(records: DataFrame) -> DataFrame:
    """Aggregate reactions by export month and kind, flagging kinds with a fact table column."""
    reactions = unnest_posts(records, "exported_at", "post_id", "post_reaction").select(
        month_start("exported_at").alias("export_month"),
        "post_id",
        F.explode("post_reaction").alias("kind", "value"),
    )
    return reactions.groupBy("export_month", "kind").agg(
        F.count("*").alias("entries"),
        F.count_if(F.isnull("value")).alias("null_entries"),
        F.count_distinct("post_id").alias("posts"),
        F.zeroifnull(F.sum("value")).alias("total"),
        F.col("kind").isin(*REACTION_KINDS).alias("in_fact"),
    )


def find_excluded_posts(records: DataFrame) -> DataFrame:
    """Return the exported posts excluded from the fact table, with the reason.

    ``in_fact_anyway`` is true if another export of the same post qualifies.
    """
    id_cols = ("record_id", "post_number", "post_id", "user_id")
    exclusion_rules = MISSING_KEY_CONDITIONS | UNENGAGED_CONDITIONS
    reason = F.coalesce(
        *(F.when(F.expr(rule), name) for name, rule in exclusion_rules.items())
    )
    posts = unnest_posts(records, *id_cols, "post_reaction", "post_comments")
    labeled = posts.select(*id_cols, reason.alias("reason"))
    in_fact = labeled.filter("reason is null").select(
        "post_id", F.lit(True).alias("found")
    )
    excluded = lookup_join(
        labeled.dropna(subset="reason"), in_fact.distinct(), ["post_id"], "left"
    )
    return excluded.select(
        *id_cols, "reason", F.isnotnull("found").alias("in_fact_anyway")
    )


def find_conversion_failures(records: DataFrame) -> DataFrame:
    """Count each raw age or timestamp that converts to null, alongside its field's value count."""
    comment_times = F.transform(
        "posts.comments", lambda comments: comments["timestamp"]
    )
    fields = {
        "age": (F.array("age"), to_whole_number),
        "date_created": (F.array("date_created"), to_instant),
        "post_timestamp": (F.col("posts.timestamp"), to_instant),
        "comment_timestamp": (F.flatten(F.array_compact(comment_times)), to_instant),
    }

    def get_raw_values(name: str) -> Column:
        return F.array_compact(fields[name][0])

    field_structs = [
        F.struct(F.lit(name).alias("field_name"), get_raw_values(name).alias("texts"))
        for name in fields
    ]
    values = records.select("record_id", F.inline(F.array(*field_structs))).select(
        "record_id", "field_name", F.explode("texts").alias("raw_value")
    )
    field = F.col("field_name")
    is_invalid = F.coalesce(
        *(
            F.when(field == name, F.isnull(parse("raw_value")))
            for name, (_, parse) in fields.items()
        )
    )
    totals = [
        expr
        for name in fields
        for expr in (F.lit(name), F.sum(list_length(get_raw_values(name))))
    ]
    return (
        values.filter(is_invalid)
        .groupBy("field_name", "raw_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("record_id").alias("records"),
        )
        .withColumn(
            "field_values", records.select(F.create_map(*totals)).scalar()[field]
        )
    )


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys with multiple rows, flagged as ``conflicting`` if the rows are not identical."""
    return (
        count_copies(rows.dropna(subset=key), key)
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .selectExpr("*", "versions > 1 as conflicting")
    )


def find_skipped_changes(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return existing keys with changed incoming rows, which an insert-only load skips.

    Uses a union and aggregation rather than a join to avoid fan-out on keys with many versions.
    """
    combined = union_all([incoming, existing.withColumn("stored", F.lit(True))]).dropna(
        subset=key
    )
    return (
        combined.groupBy(existing.columns)
        .agg(F.max("stored").alias("stored"))
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(
            F.count("stored").alias("stored_versions"),
            F.count_if(F.isnull("stored")).alias("skipped_versions"),
        )
        .filter("stored_versions > 0 and skipped_versions > 0")
    )


def find_orphan_keys(
    rows: DataFrame, dimension: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the foreign keys in ``rows`` that are missing from the dimension.

    Both sides are reduced to one row per key before the join.
    """
    grouped = rows.dropna(subset=key).groupBy(key)
    key_stats = grouped.agg(
        F.count("*").alias("row_count"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
    )
    orphans = key_stats.join(dimension.select(key).distinct(), key, "left_anti")
    return orphans.withColumnRenamed(key, "key_value")


def find_comment_count_mismatches(facts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return posts whose fact table comment count differs from their number of stored comments."""
    inputs = [
        facts.select("post_id", "comments_count"),
        comments.select("post_id", "comment_id"),
    ]
    counts = (
        union_all(inputs)
        .dropna(subset="post_id")
        .groupBy("post_id")
        .agg(
            F.max("comments_count").alias("fact_comments"),
            F.count_distinct("comment_id").alias("stored_comments"),
        )
    )
    difference = F.col("stored_comments") - F.zeroifnull("fact_comments")
    finding = (
        F.when(F.isnull("fact_comments"), "not_in_fact")
        .when(difference > 0, "fact_behind")
        .otherwise("fact_ahead")
    )
    return counts.filter(difference != 0).withColumns(
        {"difference": difference, "finding": finding}
    )


def reaction_kind_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly totals per reaction kind in the feed, including kinds the fact table omits."""
    return summarize_reaction_kinds(read_table(spark, folder, "user_records"))


def fact_exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the exported posts excluded from the engagement fact table, with the reason."""
    return find_excluded_posts(read_without_comment_text(spark, folder))


def conversion_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw ages and timestamps in the feed that type conversion turns into null."""
    return find_conversion_failures(read_without_comment_text(spark, folder))


def load_skipped_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report existing keys whose changes in ``user_records`` an insert-only load silently skips."""
    findings = []
    for table in STAR_TABLES:
        existing = read_table(spark, folder, table.warehouse_name)
        skipped = find_skipped_changes(
            build_from_folder(spark, folder, table), existing, table.key
        )
        findings.append(skipped.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(findings)


def warehouse_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate load keys in the user, post, comment and fact tables."""
    findings = []
    for table in (USER, POST, COMMENT, ENGAGEMENT):
        duplicates = find_duplicate_keys(
            read_table(spark, folder, table.warehouse_name), table.key
        )
        findings.append(
            duplicates.select(F.lit(table.warehouse_name).alias("table_name"), "*")
        )
    return union_all(findings)


def warehouse_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report user and post keys in the fact and comment tables that have no dimension row."""
    findings = []
    for table, time_col in (
        (ENGAGEMENT, "post_timestamp"),
        (COMMENT, "comment_timestamp"),
    ):
        for dimension in (USER, POST):
            rows, dim_rows = read_tables(
                spark, folder, table.warehouse_name, dimension.warehouse_name
            )
            link = F.lit(f"{table.name}_{dimension.name}").alias("link_name")
            findings.append(
                find_orphan_keys(rows, dim_rows, dimension.key, time_col).select(
                    link, "*"
                )
            )
    return union_all(findings)


def stale_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report posts whose comment counts differ between the fact and comment tables."""
    return find_comment_count_mismatches(
        *read_tables(spark, folder, "wh_engagement", "wh_comment")
    )
