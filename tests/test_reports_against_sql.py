"""Test each exact report against its reference SQL on sample, edge-case and empty tables."""

import pytest

from activitymart.reports import comments, engagement, history, tags, users
from activitymart.reports import duckdb_sql as sql

JOBS = {
    engagement.monthly_engagement_by_gender: sql.TOTALS_BY_MONTH_AND_GENDER,
    engagement.engagement_calendar_rollup: sql.TOTALS_BY_PERIOD,
    engagement.weekday_hour_engagement: sql.ENGAGEMENT_BY_WEEKDAY_AND_HOUR,
    engagement.top_posts_per_month: sql.TOP_POSTS_BY_MONTH,
    engagement.location_reaction_mix: sql.REACTION_MIX_BY_LOCATION,
    engagement.breakout_posts: sql.BREAKOUT_POSTS,
    tags.tag_engagement: sql.ENGAGEMENT_BY_TAG,
    tags.related_tags: sql.COOCCURRING_TAGS,
    tags.weekly_trending_tags: sql.TRENDING_TAGS,
    tags.frequent_tag_sets: sql.FREQUENT_TAG_SETS,
    users.commenter_demographic_cube: sql.COMMENTS_BY_DEMOGRAPHIC,
    users.user_activity_summary: sql.USER_SUMMARIES,
    users.signup_cohort_retention: sql.RETENTION_BY_COHORT,
    users.rolling_active_users: sql.ACTIVE_USERS_BY_DAY,
    comments.first_comment_delay: sql.FIRST_REPLIES,
    comments.comment_sessions: sql.COMMENT_SESSIONS,
    comments.post_peak_comment_rate: sql.PEAK_COMMENT_HOURS,
    history.user_dim_history: sql.PROFILE_VERSIONS,
    history.post_engagement_growth: sql.COUNT_DELTAS,
    history.commenter_profile_as_of: sql.COMMENTS_WITH_PROFILES,
}


@pytest.mark.parametrize("job", JOBS)
def test_report_matches_sql(sql_comparisons, job):
    sql_comparisons[job].result()
