"""Gap-based sessionization of events, such as a user's visits or the threads under a post.

``session_window`` would sort all events for a key in one task. Instead, events are pre-aggregated
to one span per time slot. Slots are as long as the gap, so a session cannot break within one. Even
for a hot key, the window then holds at most one row per slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activitymart.functions.times import time_bucket


def aggregate_time_slots(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and the number of ``events`` per key and ``slot``."""
    return events.groupBy(key, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count("*").alias("events"),
    )


def assign_session_numbers(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add ``run``, the 1-based session number within each key.

    A new session starts after inactivity longer than ``gap``. Spans may overlap or be nested.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.ifnull(
        F.col("started_at") > max_prior_end + F.lit(gap), F.lit(True)
    )
    flagged = spans.withColumn("_opens_run", is_new_session)
    return flagged.withColumn("run", F.count_if("_opens_run").over(window)).drop(
        "_opens_run"
    )
