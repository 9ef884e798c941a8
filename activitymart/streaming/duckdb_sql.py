"""DuckDB batch queries that give tests the expected final output of each streaming job."""

from activitymart.functions.duckdb_sql import parse_timestamp, label, parse_integer
from activitymart.plans.duckdb_sql import (
    APPENDED_COMMENTS,
    EXPORTED_COMMENTS,
    EXPORTED_POSTS,
    NEW_ROWS_BY_KEY,
    PARSED_LINES,
    PROFILE_PROJECTION,
    with_export_lines_cte,
)
from activitymart.reports.duckdb_sql import (
    DISTINCT_COMMENTS,
    EXPORTED_COUNTS,
    sessionize_comments_sql,
)

INGESTED_POSTS = f"""
SELECT line_id, post_number, user_id, post.post_id, post.post_text, post.shares AS no_post_shares,
       {parse_timestamp("post.timestamp")} AS post_timestamp,
       coalesce(len(post.comments), 0)::INT AS comments_count,
       coalesce(len(post.tags), 0)::INT AS tags_count
FROM (SELECT line_id, record.user_id, generate_subscripts(record.posts, 1)::INT AS post_number,
             unnest(record.posts) AS post
      FROM ({PARSED_LINES}))
"""

# Exclude the text, which depends on arrival order for edited comments.
NEW_COMMENT_KEYS = (
    f"SELECT DISTINCT * EXCLUDE (comment_text) FROM ({APPENDED_COMMENTS})"
)

_LINE_BATCH_INDEX = """(line_id - (SELECT min(line_id) FROM export_lines))
    // (SELECT (max(line_id) - min(line_id)) // 3 + 1 FROM export_lines)"""
_NEW_ROWS_BY_BATCH = " UNION ALL ".join(
    f"""SELECT *, {batch} AS batch
    FROM ({with_export_lines_cte(NEW_ROWS_BY_KEY, f"{_LINE_BATCH_INDEX} = {batch}")})"""
    for batch in range(3)
)
FIRST_BATCH_ROWS_BY_KEY = f"""
SELECT table_name, key_value,
       if(key_value IS NULL, sum(new_rows), arg_min(new_rows, batch))::BIGINT AS stored_rows
FROM ({_NEW_ROWS_BY_BATCH}) GROUP BY table_name, key_value
"""

_NEGATIVE_COUNT = "post.shares < 0 OR list_min(map_values(post.reactions)) < 0"
_RULES = {
    "null_user_id": ("FROM user_records", "user_id IS NULL"),
    "null_username": ("FROM user_records", "username IS NULL"),
    "negative_age": ("FROM user_records", f"{parse_integer('age')} < 0"),
    "null_post_id": (EXPORTED_POSTS, "post.post_id IS NULL"),
    "null_post_text": (EXPORTED_POSTS, "post.post_text IS NULL"),
    "negative_counts": (EXPORTED_POSTS, _NEGATIVE_COUNT),
    "null_commenter": (EXPORTED_COMMENTS, "entry.user_id IS NULL"),
    "null_comment_time": (
        EXPORTED_COMMENTS,
        f"{parse_timestamp('entry.timestamp')} IS NULL",
    ),
}

DAILY_RULE_COUNTS = "UNION ALL".join(f"""
    SELECT export_date, '{rule}' AS rule_name, count(exported_at) AS checked,
           count(exported_at) FILTER ({violation_predicate}) AS violations
    FROM (SELECT DISTINCT exported_at::DATE AS export_date FROM user_records)
    LEFT JOIN ({source_query}) ON exported_at::DATE = export_date
    GROUP BY export_date
    """ for rule, (source_query, violation_predicate) in _RULES.items())

CURRENT_PROFILES = f"""
SELECT {PROFILE_PROJECTION}, min(exported_at) OVER (PARTITION BY user_id) AS first_exported_at,
       exported_at AS last_exported_at, count(*) OVER (PARTITION BY user_id) AS records
FROM user_records WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, record_id DESC) = 1
"""

AUTHOR_TOTALS = f"""
SELECT user_id, count(*) AS posts, sum(reactions)::BIGINT AS reactions,
       sum(shares)::BIGINT AS shares, sum(comments)::BIGINT AS comments
FROM (FROM ({EXPORTED_COUNTS}) WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY post_id ORDER BY exported_at DESC, record_id DESC, post_number DESC) = 1)
GROUP BY user_id
"""

HOURLY_COMMENTS = f"""
SELECT post_id, date_trunc('hour', comment_timestamp) AS hour_start, count(*) AS comments,
       min(comment_timestamp) AS first_at, max(comment_timestamp) AS last_at
FROM ({DISTINCT_COMMENTS}) WHERE post_id IS NOT NULL AND comment_timestamp IS NOT NULL
GROUP BY ALL
"""

SLIDING_TAG_COUNTS = f"""
WITH tagged AS (
    SELECT DISTINCT post_id, {label("typed")} AS tag, posted_on
    FROM (SELECT post.post_id, unnest(post.tags) AS typed,
                 ({parse_timestamp("post.timestamp")})::DATE AS posted_on
          FROM ({EXPORTED_POSTS}))
    WHERE post_id IS NOT NULL AND tag IS NOT NULL AND posted_on IS NOT NULL)
SELECT window_start, window_start + 7 AS window_end, tag, count(*) AS uses
FROM (SELECT tag, posted_on - unnest(range(7))::INT AS window_start FROM tagged)
GROUP BY window_start, tag
"""

EARLY_COMMENTS = """
SELECT DISTINCT post_id, wh_engagement.user_id AS author_id, post_timestamp,
       wh_comment.user_id AS commenter_id, comment_timestamp,
       (epoch_us(comment_timestamp) - epoch_us(post_timestamp)) // 1000000 AS delay_seconds
FROM wh_engagement JOIN wh_comment USING (post_id)
WHERE wh_comment.user_id IS NOT NULL
    AND comment_timestamp BETWEEN post_timestamp AND post_timestamp + INTERVAL 1 HOUR
"""

COMMENT_THREADS = f"""
SELECT post_id, min(comment_timestamp) AS started_at, max(comment_timestamp) AS ended_at,
       count(*) AS comments
FROM ({sessionize_comments_sql("post_id")}) GROUP BY post_id, run
"""

SPIKE_ALERTS = f"""
WITH plausible AS (
    FROM ({DISTINCT_COMMENTS})
    WHERE post_id IS NOT NULL AND epoch_us(comment_timestamp) BETWEEN 1 AND epoch_us(now())),
hourly AS (
    SELECT post_id, date_trunc('hour', comment_timestamp) AS hour_start, count(*) AS comments
    FROM plausible GROUP BY ALL),
spiking AS (
    SELECT *, (12 + coalesce(sum(greatest(comments - 2, 0)) OVER (
                  PARTITION BY post_id ORDER BY hour_start
                  RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)) / 6
              AS usual_comments
    FROM hourly QUALIFY comments >= 4 * usual_comments)
FROM spiking
QUALIFY lag(hour_start) OVER (PARTITION BY post_id ORDER BY hour_start)
    IS DISTINCT FROM hour_start - INTERVAL 1 HOUR
"""
