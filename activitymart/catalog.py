"""Registry of the batch jobs and streams that can be run by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from activitymart.graph import communities, components, influence, interactions, reach
from activitymart.models import (
    automation,
    forecasts,
    recommend,
    segments,
    tagging,
    topics,
)
from activitymart.plans import (
    audits,
    drift,
    extract,
    flatten,
    legacy,
    transform,
    trials,
    upkeep,
)
from activitymart.reports import comments, engagement, estimates, history, tags, users
from activitymart.schema import RECORDS_WITHOUT_COMMENT_TEXT
from activitymart.streaming import activity, alerts, current, ingest
from activitymart.streaming.runner import RunningStream

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    *(extract, drift, flatten, transform, legacy, trials, upkeep, audits),
    *(engagement, users, comments, tags, history, estimates),
    *(interactions, influence, reach, components, communities),
    *(forecasts, segments, recommend, tagging, topics, automation),
    *(ingest, current, activity, alerts),
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose required parameters are ``spark, folder``."""
    jobs = {}
    for name, member in vars(module).items():
        if inspect.isfunction(member) and member.__module__ == module.__name__:
            parameters = inspect.signature(member).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "folder"] and not name.startswith("_"):
                jobs[name] = member
    return jobs


JOBS = {
    name: job for module in _JOB_MODULES for name, job in _discover_jobs(module).items()
}


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's entry point and inputs.

    ``start`` takes one streaming DataFrame per table in ``reads``, the stream settings and, if
    ``loads_warehouse`` is set, a warehouse. ``schema`` is an explicit read schema for cases where
    Spark cannot prune columns automatically.
    """

    start: Callable[..., RunningStream]
    reads: tuple[str, ...]
    loads_warehouse: bool = False
    schema: StructType | None = None


STREAMS = {
    spec.start.__name__: spec
    for spec in (
        StreamSpec(ingest.ingest_posts, ("export_lines",)),
        StreamSpec(ingest.load_star, ("export_lines",), loads_warehouse=True),
        StreamSpec(ingest.load_comments, ("user_records",), loads_warehouse=True),
        StreamSpec(ingest.monitor_quality, ("user_records",)),
        StreamSpec(current.track_profiles, ("user_records",)),
        StreamSpec(
            current.track_author_totals,
            ("user_records",),
            schema=RECORDS_WITHOUT_COMMENT_TEXT,
        ),
        StreamSpec(activity.count_tags_in_windows, ("user_records",)),
        StreamSpec(activity.count_hourly_comments, ("wh_comment",)),
        StreamSpec(activity.track_threads, ("wh_comment",)),
        StreamSpec(activity.match_early_comments, ("wh_engagement", "wh_comment")),
        StreamSpec(alerts.alert_on_spikes, ("wh_comment",)),
    )
}


def get_summary(func: Callable) -> str:
    """Return the first line of a function's docstring, without inline code markup."""
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
