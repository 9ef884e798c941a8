"""Test each stream's final output against its batch SQL on sample, edge-case and empty input."""

import pytest

from activitymart.plans.duckdb_sql import APPENDED_COMMENTS
from activitymart.streaming import activity, alerts, current, ingest
from activitymart.streaming import duckdb_sql as sql
from tests.support import assert_matches_sql, query, collect_sorted_rows

JOBS = {
    ingest.stream_ingest_posts: sql.INGESTED_POSTS,
    ingest.stream_load_star_schema: sql.FIRST_BATCH_ROWS_BY_KEY,
    ingest.stream_quality_monitor: sql.DAILY_RULE_COUNTS,
    current.stream_current_profiles: sql.CURRENT_PROFILES,
    current.stream_author_totals: sql.AUTHOR_TOTALS,
    activity.stream_hourly_comments: sql.HOURLY_COMMENTS,
    activity.stream_sliding_tag_counts: sql.SLIDING_TAG_COUNTS,
    activity.stream_early_comments: sql.EARLY_COMMENTS,
    activity.stream_comment_threads: sql.COMMENT_THREADS,
    alerts.stream_comment_spike_alerts: sql.SPIKE_ALERTS,
}


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_sql(sql_comparisons, job):
    sql_comparisons[job].result()


def test_comment_stream_appends_one_source_row_per_new_id(spark, folder):
    appended_df = ingest.stream_load_comments(spark, folder)
    assert_matches_sql(appended_df.drop("comment_text"), folder, sql.NEW_COMMENT_KEYS)
    assert set(collect_sorted_rows(appended_df)) <= set(
        collect_sorted_rows(query(folder, APPENDED_COMMENTS))
    )
