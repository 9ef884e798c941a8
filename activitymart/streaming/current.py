"""Streaming current-state tables for user profiles and author totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.operators.joins import union_all
from activitymart.operators.ranking import latest_per_key
from activitymart.plans.flatten import (
    POST_ORDER,
    RECORD_ORDER,
    extract_post_counts,
    profiles,
)
from activitymart.schema import LONG, RECORDS_WITHOUT_COMMENT_TEXT, TEXT, USER, struct
from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.scratch import materialized
from activitymart.streaming.feeds import replay
from activitymart.streaming.runner import (
    RunningStream,
    StreamSettings,
    start,
    upsert_into_table,
)

_METRIC_COLUMNS = ("reactions", "shares", "comments")
_AUTHOR_TOTALS_SCHEMA = struct(
    user_id=TEXT, posts=LONG, **dict.fromkeys(_METRIC_COLUMNS, LONG)
)


def track_profiles(records: DataFrame, settings: StreamSettings) -> RunningStream:
    """Upsert each user's latest profile into ``profiles``.

    An older record that arrives late is counted but does not overwrite a newer profile.
    """
    latest_profiles = latest_per_key(
        profiles(records, *RECORD_ORDER).dropna(subset="user_id"),
        ["user_id"],
        RECORD_ORDER,
        F.min("exported_at").alias("first_exported_at"),
        F.count("*").alias("records"),
    ).selectExpr(
        *USER.columns, "first_exported_at", "exported_at as last_exported_at", "records"
    )
    return upsert_into_table(latest_profiles, settings, "profiles", ["user_id"])


def _get_latest_post_versions(records: DataFrame) -> DataFrame:
    """Return each post's latest export as a ``version`` struct, where newer exports sort higher."""
    exports = extract_post_counts(records).dropna(subset="user_id")
    version = F.struct(*POST_ORDER, "user_id", *_METRIC_COLUMNS)
    return exports.groupBy("post_id").agg(F.max(version).alias("version"))


def _select_signed_counts(versions: DataFrame, column: str, sign: int) -> DataFrame:
    metric_exprs = (
        f"{sign} * {column}.{metric} as {metric}" for metric in _METRIC_COLUMNS
    )
    non_null_versions = versions.dropna(subset=column)
    return non_null_versions.selectExpr(
        f"{column}.user_id", f"{sign} as posts", *metric_exprs
    )


def track_author_totals(records: DataFrame, settings: StreamSettings) -> RunningStream:
    """Maintain per-author totals in ``totals``, counting only the latest export of each post.

    Spark cannot chain two aggregations in update mode, so the latest exports are stored in a second
    table, ``posts``. Totals are updated incrementally: a newer export is added, and the one it
    replaces, which may belong to another author, is subtracted. This avoids re-aggregating a
    high-volume author's other posts.
    """
    spark = records.sparkSession
    posts = KeyedTable(
        spark,
        settings.path("posts"),
        _get_latest_post_versions(records).schema,
        ["post_id"],
    )
    totals = KeyedTable(
        spark, settings.path("totals"), _AUTHOR_TOTALS_SCHEMA, ["user_id"]
    )

    def update_totals(changes: DataFrame, batch: str) -> None:
        deltas = union_all(
            [
                _select_signed_counts(changes, "version", 1),
                _select_signed_counts(changes, "stored", -1),
            ]
        )
        updated_totals = (
            deltas.unionByName(totals.read(matching=deltas.select("user_id")))
            .groupBy("user_id")
            .agg(
                *(F.sum(metric).alias(metric) for metric in ("posts", *_METRIC_COLUMNS))
            )
        )
        totals.upsert(updated_totals, batch, delete=F.col("posts") == 0)

    def filter_newer_versions(incoming: DataFrame) -> DataFrame:
        existing = posts.read(matching=incoming.select("post_id")).toDF(
            "post_id", "stored"
        )
        return incoming.join(existing, "post_id", "left").filter(
            "stored is null or version > stored"
        )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with (
            materialized(_get_latest_post_versions(batch_df), spark) as incoming,
            materialized(filter_newer_versions(incoming)) as changes,
        ):
            if totals.batch_size(batch) is None:
                update_totals(changes, batch)
            posts.upsert(changes.drop("stored"), batch)

    return RunningStream(start(records, settings, posts, process_batch).query, totals)


def stream_current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ``user_records`` out of order and return each user's current profile."""
    return replay(spark, folder, track_profiles, "user_records")


def stream_author_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ``user_records`` and return per-author totals from each post's latest export."""
    schema = RECORDS_WITHOUT_COMMENT_TEXT
    return replay(spark, folder, track_author_totals, "user_records", schema=schema)
