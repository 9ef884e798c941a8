"""History reports derived from repeated exports, covering changes the insert-only warehouse omits."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from activitymart.functions.times import HOUR, time_bucket
from activitymart.operators.joins import union_all
from activitymart.operators.ordered import scan_in_order
from activitymart.operators.ranking import latest_per_key
from activitymart.plans.dimensions import extract_comment_keys
from activitymart.plans.flatten import (
    POST_ORDER,
    RECORD_ORDER,
    extract_post_counts,
    profiles,
)
from activitymart.reports.views import COMMENT_KEY_COLUMNS, deduplicate_comments
from activitymart.schema import PROFILE_COLUMNS
from activitymart.sources.tables import read_table, read_without_comment_text

_METRIC_COLUMNS = ("reactions", "shares", "comments")


def _profile_snapshots(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record's ``columns`` as a ``profile`` struct per user and export time."""
    exports = profiles(records, *RECORD_ORDER).dropna(subset="user_id")
    latest_profile = F.max_by(F.struct(*columns), "record_id").alias("profile")
    return exports.groupBy("user_id", "exported_at").agg(latest_profile)


def _export_time_window(key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by export time.

    Expects one row per key and export run, so even a hot key has at most one row per hour.
    """
    return Window.partitionBy(key).orderBy("exported_at")


def build_profile_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per period in which a user's profile was unchanged."""
    user_window = _export_time_window("user_id")
    snapshots = _profile_snapshots(records, *PROFILE_COLUMNS)
    with_previous = snapshots.withColumn("before", F.lag("profile").over(user_window))
    valid_to = F.lead("exported_at").over(user_window)
    return with_previous.filter("not (profile <=> before)").select(
        "user_id",
        F.row_number().over(user_window).alias("version"),
        "profile.*",
        F.col("exported_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def compute_count_deltas(records: DataFrame) -> DataFrame:
    """Return each post's counts per export time, with deltas from the previous export."""
    latest = latest_per_key(
        extract_post_counts(records), ["post_id", "exported_at"], POST_ORDER
    )
    snapshot_columns = ("exported_at", *_METRIC_COLUMNS)
    previous_snapshot = F.lag(F.struct(*snapshot_columns)).over(
        _export_time_window("post_id")
    )
    return latest.withColumn("before", previous_snapshot).selectExpr(
        "post_id",
        *snapshot_columns,
        "before.exported_at as previous_exported_at",
        *(
            f"{metric} - before.{metric} as {metric}_change"
            for metric in _METRIC_COLUMNS
        ),
    )


def join_profiles_as_of(records: DataFrame) -> DataFrame:
    """Join each comment to the commenter's latest profile exported at or before the comment time.

    This as-of join unions profiles and comments into one timeline per user and forward-fills the
    profile, which avoids joining each comment to all of a user's profiles. On timestamp ties, the
    profile sorts first because its ``post_id`` is null.
    """
    snapshots = _profile_snapshots(records, "exported_at", "username", "gender", "age")
    comments = deduplicate_comments(extract_comment_keys(records), *COMMENT_KEY_COLUMNS)
    timeline = union_all(
        [
            snapshots.withColumnRenamed("exported_at", "moment"),
            comments.withColumnRenamed("comment_timestamp", "moment"),
        ]
    )
    forward_filled = scan_in_order(
        timeline,
        key=["user_id"],
        order=["moment", "post_id"],
        slice_by=time_bucket("moment", HOUR),
        previous={"known": "profile"},
    )
    return forward_filled.dropna(subset="post_id").selectExpr(
        "post_id",
        "user_id",
        "moment as comment_timestamp",
        "known.exported_at as profile_exported_at",
        "known.username",
        "known.gender",
        "known.age",
    )


def user_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 user dimension with a validity period for each profile version."""
    return build_profile_versions(read_table(spark, folder, "user_records"))


def post_engagement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Report each post's engagement counts and their growth as a time series across exports."""
    return compute_count_deltas(read_without_comment_text(spark, folder))


def commenter_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Report each exported comment with the commenter's profile as of the comment time."""
    return join_profiles_as_of(read_without_comment_text(spark, folder))
