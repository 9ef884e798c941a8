"""Post engagement reports: metrics by period, author, hour and location; top and breakout posts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_label
from activitymart.functions.counts import fact_reactions
from activitymart.functions.times import HOUR, month_label, month_start, time_bucket
from activitymart.operators.joins import lookup_join, union_all
from activitymart.operators.ordered import scan_in_order
from activitymart.operators.ranking import top_per_key
from activitymart.reports.views import (
    get_post_texts,
    get_timestamped_posts,
    get_user_attributes,
)
from activitymart.schema import REACTION_KINDS, reaction_column
from activitymart.sources.scratch import materialize
from activitymart.sources.tables import read_table, read_tables

_HOURS_PER_WEEK = 7 * 24


def _engagement_sums() -> list[Column]:
    return [
        F.sum(fact_reactions()).alias("reactions"),
        F.sum("no_post_shares").alias("shares"),
        F.sum("comments_count").alias("comments"),
    ]


def totals_by_month_and_gender(
    facts: DataFrame, users: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate all fact rows by calendar month and author gender.

    Rows are pre-aggregated by author and month so that hot keys do not skew the join with users.
    """
    days = calendar.groupBy("date").agg(
        F.min("year").alias("year"), F.min("month").alias("month")
    )
    facts = facts.withColumn("date", F.to_date("post_timestamp"))
    facts_with_month = lookup_join(facts, days, ["date"], "left")
    author_totals = facts_with_month.groupBy("user_id", "year", "month").agg(
        F.count("*").alias("fact_rows"), *_engagement_sums()
    )
    return (
        author_totals.join(get_user_attributes(users), "user_id", "left")
        .fillna({"gender": "unknown"})
        .groupBy("year", "month", "gender")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("user_id").alias("authors"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("reactions", "shares", "comments")
            ),
        )
    )


def _periods_for_day(day: Column) -> Column:
    """Return ``(period_level, period_label)`` structs for the five periods containing ``day``."""
    year = F.substring_index(day.cast("string"), "-", 1)
    labels = {
        "day": day.cast("string"),
        "month": month_label(day),
        "quarter": F.concat(year, F.lit("-Q"), F.quarter(day).cast("string")),
        "year": year,
        "total": F.lit("all"),
    }
    periods = (
        F.struct(F.lit(level).alias("period_level"), label.alias("period_label"))
        for level, label in labels.items()
    )
    return F.array(*periods)


def totals_by_period(facts: DataFrame) -> DataFrame:
    """Aggregate all timestamped fact rows by day, month, quarter and year, with a grand total.

    A rollup with two distinct counts would expand each row into fifteen. Instead, sums are
    pre-aggregated by day, and each post and author is reduced to its set of days, before exploding
    into periods.
    """
    dated = facts.withColumn("day", F.to_date("post_timestamp")).dropna(
        subset="post_timestamp"
    )
    daily_totals = dated.groupBy("day").agg(
        F.count("*").alias("fact_rows"), *_engagement_sums()
    )
    partial_totals = [
        daily_totals.select("*", F.inline(_periods_for_day(daily_totals.day)))
    ]
    for key, count_column in (("post_id", "posts"), ("user_id", "authors")):
        day_sets = dated.groupBy(key).agg(
            F.sort_array(F.collect_set("day")).alias("days")
        )
        day_set_counts = day_sets.groupBy("days").agg(F.count("*").alias(count_column))
        periods = F.array_distinct(F.flatten(F.transform("days", _periods_for_day)))
        partial_totals.append(day_set_counts.select(count_column, F.inline(periods)))
    measures = ("fact_rows", "posts", "authors", "reactions", "shares", "comments")
    by_period = union_all(partial_totals).groupBy("period_level", "period_label")
    return by_period.agg(*(F.sum(measure).alias(measure) for measure in measures))


def engagement_by_weekday_and_hour(facts: DataFrame) -> DataFrame:
    """Compute the post count and the mean and exact median engagement for each hour of the week.

    The median is computed from a histogram, so each hour's task holds one row per distinct
    engagement value rather than one per post.
    """
    slot = (F.dayofweek("posted_at") - 1) * 24 + F.hour("posted_at")
    histogram = (
        get_timestamped_posts(facts, "engagement")
        .groupBy(slot.alias("slot"), "engagement")
        .count()
    )
    slot_window = Window.partitionBy("slot")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(slot_window.orderBy("engagement")),
            "half": F.sum("count").over(slot_window) / 2,
        }
    )
    slot_stats = cumulative_counts.groupBy("slot").agg(
        F.sum("count").alias("posts"),
        F.expr("sum(double(engagement) * count) / sum(count)").alias("mean_engagement"),
        F.expr(
            "avg(engagement) filter (where half between reached - count and reached)"
        ).alias("median_engagement"),
    )
    slots = facts.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF("slot")
    return slots.join(F.broadcast(slot_stats), "slot", "left").selectExpr(
        "int(slot div 24 + 1) as weekday",
        "int(slot % 24) as hour",
        "ifnull(posts, 0) as posts",
        "mean_engagement",
        "median_engagement",
    )


def top_posts_by_month(
    facts: DataFrame, posts: DataFrame, users: DataFrame, count: int = 10
) -> DataFrame:
    """Return each month's top posts by engagement, looking up text and usernames only for those."""
    candidates = get_timestamped_posts(facts, "author_id", "engagement").select(
        month_start("posted_at").alias("post_month"),
        "post_id",
        F.col("author_id").alias("user_id"),
        "engagement",
    )
    sort_order = [F.desc("engagement"), "post_id"]
    top_posts = materialize(top_per_key(candidates, ["post_month"], sort_order, count))
    texts = get_post_texts(posts.join(top_posts, "post_id", "left_semi"))
    authors = get_user_attributes(users.join(top_posts, "user_id", "left_semi"))
    return (
        top_posts.join(texts, "post_id", "left")
        .join(authors, "user_id", "left")
        .select(
            "post_month",
            "place",
            "post_id",
            "user_id",
            "username",
            "post_text",
            "engagement",
        )
    )


def reaction_mix_by_location(facts: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each reaction kind's share per location and its lift over the overall share."""
    reaction_counts = facts.groupBy("post_id").agg(
        *(
            F.greatest(F.max(reaction_column(kind)), F.lit(0)).alias(kind)
            for kind in REACTION_KINDS
        )
    )
    locations = posts.groupBy("post_id").agg(
        F.min(to_label("post_location")).alias("post_location")
    )
    location_totals = materialize(
        reaction_counts.join(locations, "post_id", "left")
        .fillna({"post_location": "unknown"})
        .groupBy("post_location")
        .agg(
            F.count("*").alias("posts"),
            *(F.sum(kind).alias(kind) for kind in REACTION_KINDS),
        )
        .withColumn("all_kinds", sum(map(F.col, REACTION_KINDS)))
        .unpivot(
            ["post_location", "posts", "all_kinds"], REACTION_KINDS, "kind", "reactions"
        )
    )
    overall_share_by_kind = location_totals.groupBy("kind").agg(
        F.try_divide(F.sum("reactions"), F.sum("all_kinds")).alias("usual_share")
    )
    share = F.try_divide("reactions", "all_kinds")
    return location_totals.join(F.broadcast(overall_share_by_kind), "kind").select(
        "post_location",
        "kind",
        "posts",
        "reactions",
        share.alias("share"),
        F.try_divide(share, "usual_share").alias("lift"),
    )


def find_breakout_posts(
    facts: DataFrame,
    min_ratio: int = 3,
    baseline_posts: int = 10,
    min_baseline_posts: int = 5,
) -> DataFrame:
    """Find posts with at least ``min_ratio`` times their author's trailing mean engagement.

    To handle skew, each author's posts are numbered and split into blocks. Each block also includes
    the last rows of the previous one, so the sliding window never needs all of an author's posts in
    a single task.
    """
    posts = get_timestamped_posts(facts, "author_id", "engagement").withColumn(
        "one", F.lit(1)
    )
    numbered_posts = scan_in_order(
        posts.withColumnRenamed("author_id", "user_id"),
        key=["user_id"],
        order=["posted_at", "post_id"],
        slice_by=time_bucket("posted_at", HOUR),
        totals={"number": "one"},
    )
    block_size = 20 * baseline_posts
    primary_block = F.expr(f"number div {block_size}")
    blocks = F.sequence(
        primary_block, F.expr(f"(number + {baseline_posts}) div {block_size}")
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("number")
    baseline_window = block_window.rowsBetween(-baseline_posts, -1)
    return (
        numbered_posts.withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "baseline_posts": F.count("*").over(baseline_window).cast("int"),
                "baseline_total": F.sum("engagement").over(baseline_window),
            }
        )
        .filter(F.col("block") == primary_block)
        .filter(f"baseline_posts >= {min_baseline_posts} and baseline_total > 0")
        .filter(f"engagement * baseline_posts >= {min_ratio} * baseline_total")
        .withColumn("baseline_mean", F.expr("baseline_total / baseline_posts"))
        .select(
            "post_id",
            "user_id",
            "posted_at",
            "engagement",
            "baseline_posts",
            "baseline_mean",
        )
        .withColumn("ratio", F.expr("engagement / baseline_mean"))
    )


def monthly_engagement_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Report engagement by month and author gender, using the calendar and user dimensions."""
    tables = read_tables(spark, folder, "wh_engagement", "wh_user", "wh_calendar")
    return totals_by_month_and_gender(*tables)


def engagement_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up engagement by day, month, quarter and year, with a grand total."""
    return totals_by_period(read_table(spark, folder, "wh_engagement"))


def weekday_hour_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report engagement by posting time for each of the 168 hours of the week."""
    return engagement_by_weekday_and_hour(read_table(spark, folder, "wh_engagement"))


def top_posts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report each month's top ten posts by engagement, with their text and author."""
    return top_posts_by_month(
        *read_tables(spark, folder, "wh_engagement", "wh_post", "wh_user")
    )


def location_reaction_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of reaction kinds by post location."""
    return reaction_mix_by_location(
        *read_tables(spark, folder, "wh_engagement", "wh_post")
    )


def breakout_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Report posts with at least three times the mean engagement of their author's previous ten."""
    return find_breakout_posts(read_table(spark, folder, "wh_engagement"))
