"""Approximate reports using small, mergeable sketches for metrics too costly to compute exactly."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.counts import fact_reactions
from activitymart.functions.times import month_label, month_start
from activitymart.operators.bloom import build_filter, probe_filter
from activitymart.plans.dimensions import extract_comment_keys
from activitymart.plans.flatten import unnest_posts
from activitymart.reports.views import (
    COMMENT_KEY_COLUMNS,
    explode_tags,
    join_post_authors,
)
from activitymart.sources.scratch import scratch_folder
from activitymart.sources.tables import (
    read_table,
    read_tables,
    read_without_comment_text,
    write_table,
)

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error near 1.2%.
_REGISTER_BITS = 13
# Maximum number of partial sketches merged by the final task of a global aggregation.
_MERGE_FAN_IN = 256


def commenter_sketches(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the comment row count and an HLL sketch of commenters per post author and month."""
    with_authors = join_post_authors(
        comments.select(*COMMENT_KEY_COLUMNS).dropna(), facts
    )
    return with_authors.groupBy(
        "author_id", month_label("comment_timestamp").alias("month")
    ).agg(
        F.count("*").alias("comment_rows"),
        # Hash the id first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("user_id"), _REGISTER_BITS).alias("sketch"),
    )


def estimate_commenters(sketches: DataFrame) -> DataFrame:
    """Estimate each author's distinct commenters per month and overall.

    The sketches are merged, so they may come from any number of runs.
    """
    periods = sketches.withColumn(
        "period_label", F.explode(F.array("month", F.lit("all")))
    )
    return periods.groupBy("author_id", "period_label").agg(
        F.sum("comment_rows").alias("comment_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("commenters"),
    )


def monthly_percentiles(
    facts: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate monthly percentiles of the fact rows' reaction, share and comment counts."""
    metrics = {
        "reactions": fact_reactions(),
        "shares": F.col("no_post_shares"),
        "comments": F.col("comments_count"),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.percentile_approx(metric, probabilities, accuracy).alias("estimates"),
        )
        for name, metric in metrics.items()
    ]
    percentile_estimates = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"),
        F.col("estimates").alias("estimate"),
    )
    return (
        facts.dropna(subset="post_timestamp")
        .groupBy(month_start("post_timestamp").alias("post_month"))
        .agg(F.count("*").alias("fact_rows"), F.array(*summaries).alias("summaries"))
        .select("*", F.inline("summaries"))
        .select("*", F.inline(percentile_estimates))
        .select("post_month", "metric", "percentile", "fact_rows", "estimate")
    )


def estimate_frequent_tags(
    records: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find every tag with at least ``min_share`` of all tag occurrences and estimate its count.

    Counts are accurate to within ``max_error`` times the total, and tags with a share as low as
    ``min_share - 2 * max_error`` may also be returned. A single pass builds fixed-size
    frequent-items sketches that are merged in two stages, which avoids keeping a count per tag.
    """
    # The error of a sketch with m counters is at most 3.5 / m of the total.
    num_counters = math.ceil(3.5 / max_error)
    tags = explode_tags(unnest_posts(records, "post_tags"))
    merged = (
        tags.withColumn("part", F.pmod(F.spark_partition_id(), _MERGE_FAN_IN))
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {num_counters})").alias("sketch"),
            F.count("*").alias("uses"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, failing the job.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("uses").alias("total_uses"),
        )
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total_uses"
        )
        .toDF("tag", "estimated_uses", "total_uses")
        .filter(
            F.col("estimated_uses") >= F.col("total_uses") * (min_share - max_error)
        )
    )


def approx_unique_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each author's distinct commenters per month and overall from stored sketches."""
    sketches = commenter_sketches(
        *read_tables(spark, folder, "wh_comment", "wh_engagement")
    )
    return estimate_commenters(
        write_table(sketches, scratch_folder(spark, "commenter-sketches"))
    )


def approx_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of reactions, shares and comments by month."""
    return monthly_percentiles(read_table(spark, folder, "wh_engagement"))


def approx_frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find tags with at least 0.5% of the feed's tag occurrences, to within 0.1% of the total."""
    return estimate_frequent_tags(read_table(spark, folder, "user_records"))


def approx_known_comment_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check the feed's comments against a stored Bloom filter of the warehouse's comment ids.

    There are no false negatives: an id that is not ``maybe_known`` is new and can be appended
    without a lookup.
    """
    existing = read_table(spark, folder, "wh_comment")
    incoming = extract_comment_keys(read_without_comment_text(spark, folder))
    bloom_filter = write_table(
        build_filter(existing.select("comment_id")), scratch_folder(spark, "filter")
    )
    incoming_counts = incoming.groupBy("comment_id").agg(
        F.count("*").alias("batch_rows")
    )
    return probe_filter(incoming_counts, ["comment_id"], bloom_filter, "maybe_known")
