"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``unix_micros`` first cast a ``timestamp_ntz`` to the session
time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that cast.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from activitymart.functions.conversions import as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def whole_units(interval: Column, unit: timedelta) -> Column:
    """Divide an interval by ``unit``, truncating towards zero."""
    return F.call_function("div", interval, F.lit(unit))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    since_epoch = as_column(instant) - F.expr(_EPOCH)
    is_before_epoch = since_epoch < F.lit(timedelta())
    floor_adjusted = since_epoch - F.lit(width - timedelta.resolution)
    return whole_units(
        F.when(is_before_epoch, floor_adjusted).otherwise(since_epoch), width
    )


def hour_start(instant: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = F.to_date(instant).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(instant))


def week_start(instant: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(F.to_date(instant), "week")


def month_start(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(instant), "month")


def month_label(instant: Column | str) -> Column:
    """Format the timestamp as ``YYYY-MM``."""
    return F.substring_index(F.to_date(instant).cast("string"), "-", 2)


def to_timestamp_ltz(instant: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, which watermarks require."""
    since_epoch = as_column(instant) - F.expr(_EPOCH)
    return F.timestamp_micros(whole_units(since_epoch, timedelta.resolution))


def to_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.lit(timedelta.resolution)
