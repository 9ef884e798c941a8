"""Streaming alerts for spikes in a post's comment rate, using bounded state."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.times import (
    HOUR,
    to_timestamp_ntz,
    time_bucket,
    to_timestamp_ltz,
)
from activitymart.operators.joins import union_all
from activitymart.reports.views import COMMENT_KEY_COLUMNS
from activitymart.sources.scratch import scratch_folder
from activitymart.sources.tables import read_table
from activitymart.streaming.feeds import (
    REPLAY_BATCHES,
    replay_in_batches,
    create_replay_settings,
)
from activitymart.streaming.runner import (
    DROPPED,
    RunningStream,
    StreamSettings,
    append_to_table,
)


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for spike detection.

    An hour is a spike if its comment count is at least ``factor`` times the mean of the preceding
    ``baseline_hours``. Each baseline hour counts as at least ``quiet_comments``, so a few comments
    on an inactive post raise no alert, and quiet hours (the vast majority) need not stay in state.

    An hour is evaluated once event time is ``lateness`` past its end. Comments that arrive after
    that are dropped, and their count is logged.
    """

    quiet_comments: int = 2
    factor: int = 4
    baseline_hours: int = 6
    lateness: timedelta = HOUR


def _with_event_time(comments: DataFrame, ticks: DataFrame | None) -> DataFrame:
    """Add ``event_time``, count and drop rows without a post ID or valid time, and union ticks."""
    # A single future-dated comment would advance the watermark past all valid events.
    is_valid = F.expr(
        "post_id is not null and event_time > timestamp_seconds(0) "
        "and event_time <= now() + interval 1 hour"
    ).eqNullSafe(True)
    events = (
        comments.select(
            "post_id",
            "user_id",
            to_timestamp_ltz("comment_timestamp").alias("event_time"),
        )
        .observe(DROPPED, F.count_if(~is_valid).alias("implausible"))
        .filter(is_valid)
    )
    if ticks is None:
        return events
    return union_all(
        [events, ticks.select(to_timestamp_ltz("tick").alias("event_time"))]
    )


def detect_spikes(
    comments: DataFrame, rule: SpikeRule = SpikeRule(), ticks: DataFrame | None = None
) -> DataFrame:
    """Return one row for the first hour of each spike, so a multi-hour spike alerts only once.

    The watermark bounds all three stateful operators: deduplication, the hourly aggregation, and
    the sliding windows that collect each hour's count with the preceding ones. Only newer events
    advance the watermark, so a source that goes idle or ends needs ``ticks``, a heartbeat stream
    with a timestamp column named ``tick``.
    """
    hourly_counts = (
        _with_event_time(comments, ticks)
        .withWatermark("event_time", f"{rule.lateness.total_seconds()} seconds")
        .distinct()
        .groupBy("post_id", F.window("event_time", "1 hour"))
        .agg(F.count("post_id").alias("count"))
        .filter(F.col("count") > rule.quiet_comments)
        .select("post_id", "count", F.window_time("window").alias("hour_end"))
    )
    epoch_hour = F.floor(F.unix_seconds("hour_end") / 3600)
    windowed_counts = hourly_counts.groupBy(
        "post_id", F.window("hour_end", f"{rule.baseline_hours + 2} hours", "1 hour")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct(epoch_hour, "count"))).alias(
            "by_hour"
        )
    )
    last_hour = F.floor(F.unix_seconds("window.end") / 3600) - 1

    def get_count(hours_ago: int) -> Column:
        count = F.try_element_at("by_hour", last_hour - hours_ago)
        return F.ifnull(count, F.lit(rule.quiet_comments))

    def sum_baseline(hours_ago: int) -> Column:
        return sum(
            get_count(hours_ago + lag) for lag in range(1, rule.baseline_hours + 1)
        )

    def is_spike(hours_ago: int) -> Column:
        meets_threshold = (
            get_count(hours_ago) * rule.baseline_hours
            >= sum_baseline(hours_ago) * rule.factor
        )
        return (get_count(hours_ago) > rule.quiet_comments) & meets_threshold

    return windowed_counts.filter(is_spike(0) & ~is_spike(1)).select(
        "post_id",
        to_timestamp_ntz(F.timestamp_seconds(last_hour * 3600)).alias("hour_start"),
        get_count(0).alias("comments"),
        (sum_baseline(0) / rule.baseline_hours).alias("usual_comments"),
    )


def alert_on_spikes(
    comments: DataFrame,
    settings: StreamSettings,
    rule: SpikeRule = SpikeRule(),
    ticks: DataFrame | None = None,
) -> RunningStream:
    """Append the output of ``detect_spikes`` to the ``alerts`` table."""
    return append_to_table(detect_spikes(comments, rule, ticks), settings, "alerts")


def stream_comment_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts that the stored comments would have raised if processed in real time.

    Comments are replayed in event-time order, in batches of similar size, and the query runs after
    each batch. The last batch includes a heartbeat later than any valid event time, which advances
    the watermark so the final hours are evaluated too.
    """
    comments = read_table(spark, folder, "wh_comment").select(*COMMENT_KEY_COLUMNS)
    hour = F.zeroifnull(time_bucket("comment_timestamp", HOUR))
    probabilities = [index / REPLAY_BATCHES for index in range(1, REPLAY_BATCHES)]
    quantiles = comments.select(hour.alias("hour")).approxQuantile(
        "hour", probabilities, 0.01
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    batches = [
        comments.filter((hour >= lower) & (hour < upper))
        for lower, upper in pairwise(bounds)
    ]

    rule = SpikeRule()
    settings = create_replay_settings(comments)
    ticks_path = scratch_folder(spark, "ticks")
    final_tick = to_timestamp_ntz(F.now() + rule.lateness + 3 * HOUR).alias("tick")
    for batch_number, stream in enumerate(
        replay_in_batches(batches, "wh_comment"), start=1
    ):
        batch_ticks = spark.range(
            int(batch_number == len(batches)), numPartitions=1
        ).select(final_tick)
        batch_ticks.write.mode("append").parquet(ticks_path)
        ticks = spark.readStream.schema("tick timestamp_ntz").parquet(ticks_path)
        alerts = alert_on_spikes(stream, settings, rule, ticks).result()
    return alerts
