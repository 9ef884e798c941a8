"""Test the data-independent physical plan properties needed to scale to large tables."""

import re

import pytest

from activitymart.catalog import JOBS
from activitymart.plans.transform import build_table
from activitymart.schema import CALENDAR, COMMENT, ENGAGEMENT, POST, USER
from activitymart.sources.tables import read_table
from tests.support import physical_plan

LAZY_JOBS = (
    "flatten_posts",
    "parse_legacy_reactions",
    "legacy_comment_dim",
    "legacy_tag_counts",
    "conversion_failure_report",
    "load_skipped_changes",
    "monthly_engagement_by_gender",
    "commenter_demographic_cube",
    "first_comment_delay",
    "rolling_active_users",
    "comment_sessions",
    "post_peak_comment_rate",
    "breakout_posts",
    "commenter_profile_as_of",
    "interaction_edges",
)


@pytest.fixture
def feed(spark, sample_folder):
    return read_table(spark, sample_folder, "user_records")


def get_scanned_fields(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "table, shuffles, left_on_disk",
    [
        (USER, 1, {"posts"}),
        (POST, 0, {"comments", "reactions", "email"}),
        (COMMENT, 0, {"post_text", "tags", "reactions", "email"}),
        (CALENDAR, 1, {"post_text", "email"}),
        (ENGAGEMENT, 3, {"post_text", "email"}),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_builders_run_in_jvm_and_prune_unused_columns(
    feed, table, shuffles, left_on_disk
):
    plan = physical_plan(build_table(feed, table))
    assert "Python" not in plan
    assert plan.count("Exchange") == shuffles
    assert get_scanned_fields(plan) and not get_scanned_fields(plan) & left_on_disk


def test_exported_at_filter_is_pushed_down(feed):
    plan = physical_plan(
        build_table(feed.filter("exported_at >= timestamp_ntz '2024-08-01'"), POST)
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(exported_at", plan)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_jobs_avoid_cartesian_joins_and_python_udfs(
    spark, sample_folder, as_if_large, name
):
    plan = physical_plan(JOBS[name](spark, sample_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
