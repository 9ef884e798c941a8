"""User reports: demographics, activity and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activitymart.functions.counts import fact_engagement
from activitymart.functions.times import month_start
from activitymart.operators.joins import lookup_join, union_all
from activitymart.reports.views import (
    COMMENT_KEY_COLUMNS,
    get_activity_events,
    deduplicate_comments,
    get_user_attributes,
)
from activitymart.sources.tables import read_tables

# Age band labels keyed by minimum age, in descending order.
_AGE_BANDS = {50: "50+", 35: "35-49", 25: "25-34", 18: "18-24", 0: "0-17"}


def comments_by_demographic(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Count comments, commenters and posts by gender and age band. Nulls mark subtotal rows.

    The cube's input is pre-aggregated to one row per user and one per demographic group and post,
    so the cube does not process every comment.
    """
    dimensions = ("gender", "age_band")
    age_band = F.coalesce(
        *(F.when(F.col("age") >= age, label) for age, label in _AGE_BANDS.items())
    )
    demographics = get_user_attributes(users).select(
        "user_id", "gender", age_band.alias("age_band")
    )
    comment_keys = comments.select(*COMMENT_KEY_COLUMNS).dropna(subset="user_id")
    cube = (
        lookup_join(comment_keys, demographics, ["user_id"], "left")
        .fillna("unknown", dimensions)
        .distinct()
        .groupingSets(
            [(*dimensions, "user_id"), (*dimensions, "post_id")],
            *dimensions,
            "user_id",
            "post_id",
        )
        .count()
        .cube(*dimensions)
        .agg(
            F.sum(F.when(F.isnotnull("user_id"), F.col("count"))).alias("comments"),
            F.count("user_id").alias("commenters"),
            F.count_distinct("post_id").alias("posts"),
        )
    )
    # A cube over empty input has no grand total, so add an all-null row to guarantee one.
    grand_total = comments.sparkSession.range(1, numPartitions=1).select()
    counts = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("comments", "commenters", "posts")
    )
    return union_all([cube, grand_total]).groupBy(*dimensions).agg(*counts)


def summarize_users(
    users: DataFrame, facts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Summarize posts, engagement and comments for each user found in any input.

    Each source is pre-aggregated at its own finer grain, then combined with a union and a final
    aggregation to avoid outer joins.
    """
    dimension_users = users.select("user_id", F.lit(True).alias("listed"))
    post_engagement = facts.groupBy("user_id", "post_id").agg(
        F.max(fact_engagement()).alias("earned")
    )
    comment_counts = (
        deduplicate_comments(comments, "user_id")
        .groupBy("user_id", F.col("post_id").alias("commented_post"))
        .agg(F.count("*").alias("written"))
    )
    daily_activity = (
        get_activity_events(facts, comments)
        .groupBy("user_id", F.to_date("active_at").alias("day"))
        .agg(
            F.min("active_at").alias("first_active"),
            F.max("active_at").alias("last_active"),
        )
    )
    return (
        union_all([dimension_users, post_engagement, comment_counts, daily_activity])
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            (F.count("listed") > 0).alias("in_dimension"),
            F.count("post_id").alias("posts"),
            F.zeroifnull(F.sum("earned")).alias("engagement"),
            F.zeroifnull(F.sum("written")).alias("comments_written"),
            F.count("commented_post").alias("posts_commented"),
            F.min("first_active").alias("first_active"),
            F.max("last_active").alias("last_active"),
            F.count("day").alias("active_days"),
        )
    )


def retention_by_cohort(facts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the share of each signup cohort's authors who post or comment, by month offset."""
    cohorts = (
        facts.dropna(subset="user_created_date")
        .groupBy("user_id")
        .agg(month_start(F.min("user_created_date")).alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    active_months = get_activity_events(facts, comments).select(
        "user_id", month_start("active_at").alias("month")
    )
    offset = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        active_months.distinct()
        .join(cohorts, "user_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "month_offset", "cohort_users", "active_users")
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def active_users_by_day(
    facts: DataFrame, comments: DataFrame, spans: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return exact active user counts per day and over trailing windows of ``spans`` days.

    For any date, a user is counted only through their most recent active day. Each active day is
    therefore reduced to the number of days it remains the most recent, then aggregated across users
    before being exploded into the dates it covers. Each user's window partition has one row per
    active day.
    """
    active_days = get_activity_events(facts, comments).select(
        "user_id", F.to_date("active_at").alias("day")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(user_window), "day")
    intervals = active_days.distinct().select(
        "day",
        F.least(days_until_next, F.lit(max(spans))).alias("stays_latest"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )

    def count_users_if(condition: str, name: str):
        return F.expr(f"sum(if({condition}, count, 0))").alias(name)

    return (
        intervals.groupBy(intervals.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, stays_latest - 1)) as days_ago")
        .groupBy(F.date_add("day", "days_ago").alias("activity_date"))
        .agg(
            count_users_if("days_ago = 0", "daily_users"),
            *(count_users_if(f"days_ago < {span}", f"users_{span}d") for span in spans),
            count_users_if("days_ago = 0 and is_first", "new_users"),
        )
        .filter("daily_users > 0")
    )


def commenter_demographic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Report comment and commenter counts by gender and age band, with all subtotals."""
    return comments_by_demographic(*read_tables(spark, folder, "wh_comment", "wh_user"))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report post, engagement and comment totals for each user."""
    return summarize_users(
        *read_tables(spark, folder, "wh_user", "wh_engagement", "wh_comment")
    )


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly author retention by signup cohort."""
    return retention_by_cohort(
        *read_tables(spark, folder, "wh_engagement", "wh_comment")
    )


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact counts of daily, 7-day and 28-day active users, and of new users."""
    return active_users_by_day(
        *read_tables(spark, folder, "wh_engagement", "wh_comment")
    )
