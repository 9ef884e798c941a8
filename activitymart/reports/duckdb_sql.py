"""Reference DuckDB SQL for the reports, used by the tests to compute expected results.

Each query expects a data folder's tables to be registered as views with the same names.
"""

from activitymart.functions.duckdb_sql import (
    FACT_ENGAGEMENT,
    FACT_REACTIONS,
    total_exported_reactions,
    label,
)
from activitymart.plans.duckdb_sql import (
    COMMENT_DIM,
    EXPORTED_POSTS,
    PROFILE_PROJECTION,
)
from activitymart.schema import REACTION_KINDS

POST_SUMMARIES = f"""
SELECT post_id, min(user_id) AS author_id, min(post_timestamp) AS posted_at,
       max({FACT_ENGAGEMENT}) AS engagement
FROM wh_engagement GROUP BY post_id
"""

POST_TAGS = f"""
SELECT DISTINCT post_id, {label("typed")} AS tag
FROM (SELECT post_id, unnest(post_tags) AS typed FROM wh_post)
WHERE post_id IS NOT NULL AND tag IS NOT NULL
"""

DISTINCT_COMMENTS = (
    "SELECT DISTINCT post_id, user_id, comment_timestamp FROM wh_comment"
)

_TIMESTAMPED_POSTS = f"{POST_SUMMARIES} HAVING posted_at IS NOT NULL"

_USER_ATTRIBUTES = f"""
SELECT user_id, min(username) AS username, min({label("gender")}) AS known_gender,
       max(age) FILTER (age BETWEEN 0 AND 120) AS age
FROM wh_user GROUP BY user_id
"""

_ACTIVITY = """
SELECT * FROM (SELECT user_id, post_timestamp AS active_at FROM wh_engagement
               UNION SELECT user_id, comment_timestamp FROM wh_comment)
WHERE user_id IS NOT NULL AND active_at IS NOT NULL
"""

_TOTALS = f"""
sum({FACT_REACTIONS})::BIGINT AS reactions, sum(no_post_shares)::BIGINT AS shares,
sum(comments_count)::BIGINT AS comments
"""

# Engagement

TOTALS_BY_MONTH_AND_GENDER = f"""
SELECT year, month, coalesce(known_gender, 'unknown') AS gender, count(*) AS fact_rows,
       count(DISTINCT user_id) AS authors, {_TOTALS}
FROM wh_engagement
LEFT JOIN ({_USER_ATTRIBUTES}) USING (user_id)
LEFT JOIN (SELECT date, min(year) AS year, min(month) AS month FROM wh_calendar GROUP BY date)
    ON date = post_timestamp::DATE
GROUP BY ALL
"""

TOTALS_BY_PERIOD = f"""
SELECT period_level, period_label, count(*) AS fact_rows, count(DISTINCT post_id) AS posts,
       count(DISTINCT user_id) AS authors, {_TOTALS}
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year', 'total']) AS period_level,
             unnest([strftime(post_timestamp, '%Y-%m-%d'), strftime(post_timestamp, '%Y-%m'),
                     strftime(post_timestamp, '%Y-Q') || quarter(post_timestamp),
                     strftime(post_timestamp, '%Y'), 'all']) AS period_label
      FROM wh_engagement WHERE post_timestamp IS NOT NULL)
GROUP BY ALL
"""

ENGAGEMENT_BY_WEEKDAY_AND_HOUR = f"""
SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour, count(post_id) AS posts,
       avg(engagement) AS mean_engagement, median(engagement::DOUBLE) AS median_engagement
FROM range(168) AS slots(slot)
LEFT JOIN ({_TIMESTAMPED_POSTS}) ON slot = dayofweek(posted_at) * 24 + hour(posted_at)
GROUP BY slot
"""

TOP_POSTS_BY_MONTH = f"""
SELECT date_trunc('month', posted_at)::DATE AS post_month,
       (row_number() OVER (PARTITION BY post_month ORDER BY engagement DESC, post_id))::INT
           AS place,
       post_id, author_id AS user_id, username, post_text, engagement
FROM ({_TIMESTAMPED_POSTS})
LEFT JOIN (SELECT post_id, min(post_text) AS post_text FROM wh_post GROUP BY post_id)
    USING (post_id)
LEFT JOIN ({_USER_ATTRIBUTES}) AS traits ON traits.user_id = author_id
QUALIFY place <= 10
"""

_MAX_REACTION_COUNTS = ", ".join(
    f"greatest(max({kind}_reaction_count), 0)" for kind in REACTION_KINDS
)

REACTION_MIX_BY_LOCATION = f"""
WITH counts AS (
    SELECT post_id, unnest({list(REACTION_KINDS)}) AS kind, unnest([{_MAX_REACTION_COUNTS}]) AS amount
    FROM wh_engagement GROUP BY post_id),
places AS (SELECT post_id, min({label("post_location")}) AS place FROM wh_post GROUP BY post_id),
mix AS (
    SELECT coalesce(place, 'unknown') AS post_location, kind, count(*) AS posts,
           sum(amount)::BIGINT AS reactions
    FROM counts LEFT JOIN places USING (post_id) GROUP BY ALL)
SELECT *, reactions / nullif(sum(reactions) OVER (PARTITION BY post_location), 0) AS share,
       share * sum(reactions) OVER () / nullif(sum(reactions) OVER (PARTITION BY kind), 0) AS lift
FROM mix
"""

BREAKOUT_POSTS = f"""
SELECT post_id, author_id AS user_id, posted_at, engagement,
       (count(*) OVER baseline)::INT AS baseline_posts,
       avg(engagement) OVER baseline AS baseline_mean, engagement / baseline_mean AS ratio
FROM ({_TIMESTAMPED_POSTS})
WINDOW baseline AS (
    PARTITION BY author_id ORDER BY posted_at, post_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_posts >= 5 AND baseline_mean > 0
    AND engagement * baseline_posts >= 3 * sum(engagement) OVER baseline
"""

# Tags

ENGAGEMENT_BY_TAG = f"""
SELECT tag, count(*) AS posts, count(engagement) AS measured_posts,
       coalesce(sum(engagement), 0)::BIGINT AS total_engagement, avg(engagement) AS mean_engagement,
       first(post_id ORDER BY engagement DESC, post_id) FILTER (engagement IS NOT NULL)
           AS best_post_id
FROM ({POST_TAGS}) LEFT JOIN ({POST_SUMMARIES}) USING (post_id)
GROUP BY tag
"""

COOCCURRING_TAGS = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM ({POST_TAGS})),
pairs AS (
    SELECT a.tag, b.tag AS related_tag, a.uses, b.uses AS related_uses, count(*) AS posts_together
    FROM tagged AS a JOIN tagged AS b ON a.post_id = b.post_id AND a.tag <> b.tag
    GROUP BY ALL HAVING count(*) >= 2)
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY posts_together DESC, related_tag))::INT
           AS place,
       related_tag, posts_together, posts_together / uses AS confidence,
       confidence * (SELECT count(DISTINCT post_id) FROM tagged) / related_uses AS lift
FROM pairs QUALIFY place <= 5
"""

TRENDING_TAGS = f"""
WITH weekly AS (
    SELECT date_trunc('week', posted_at)::DATE AS week_start, tag, count(*) AS posts
    FROM ({POST_TAGS}) JOIN ({_TIMESTAMPED_POSTS}) USING (post_id) GROUP BY ALL),
compared AS (
    SELECT weekly.*, coalesce(earlier.posts, 0) AS previous_posts,
           weekly.posts - previous_posts AS rise
    FROM weekly LEFT JOIN weekly AS earlier
        ON earlier.tag = weekly.tag AND earlier.week_start = weekly.week_start - 7)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, posts DESC, tag))::INT
           AS place,
       tag, posts, previous_posts, rise
FROM compared WHERE rise > 0 QUALIFY place <= 10
"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE tagged AS ({POST_TAGS}),
total AS (SELECT count(DISTINCT post_id) FROM tagged),
common AS (FROM tagged QUALIFY 500 * count(*) OVER (PARTITION BY tag) >= (FROM total)),
subsets(post_id, tags) AS (
    SELECT post_id, [tag] FROM common
    UNION ALL
    SELECT post_id, list_append(tags, tag) FROM subsets JOIN common USING (post_id)
    WHERE tag > tags[-1] AND len(tags) < 4)
SELECT tags, len(tags)::INT AS set_size, count(*) AS posts, count(*) / (FROM total) AS support
FROM subsets WHERE len(tags) >= 2
GROUP BY tags HAVING count(*) >= 3 AND 500 * count(*) >= (FROM total)
"""

# Users

COMMENTS_BY_DEMOGRAPHIC = f"""
SELECT gender, age_band, count(*) AS comments, count(DISTINCT user_id) AS commenters,
       count(DISTINCT post_id) AS posts
FROM (SELECT *, coalesce(known_gender, 'unknown') AS gender,
             CASE WHEN age <= 17 THEN '0-17' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
                  WHEN age <= 49 THEN '35-49' WHEN age > 49 THEN '50+'
                  ELSE 'unknown' END AS age_band
      FROM ({DISTINCT_COMMENTS}) LEFT JOIN ({_USER_ATTRIBUTES}) USING (user_id)
      WHERE user_id IS NOT NULL)
GROUP BY CUBE (gender, age_band)
"""

USER_SUMMARIES = f"""
WITH everyone AS (
    SELECT user_id FROM wh_user UNION SELECT user_id FROM wh_engagement
    UNION SELECT user_id FROM wh_comment),
posted AS (
    SELECT user_id, count(*) AS posts, sum(earned)::BIGINT AS earned
    FROM (SELECT user_id, max({FACT_ENGAGEMENT}) AS earned FROM wh_engagement
          GROUP BY user_id, post_id)
    GROUP BY user_id),
commented AS (
    SELECT user_id, count(*) AS written, count(DISTINCT post_id) AS targets
    FROM ({DISTINCT_COMMENTS}) GROUP BY user_id),
active AS (
    SELECT user_id, min(active_at) AS first_active, max(active_at) AS last_active,
           count(DISTINCT active_at::DATE) AS dates
    FROM ({_ACTIVITY}) GROUP BY user_id)
SELECT user_id, coalesce(user_id IN (SELECT user_id FROM wh_user), false) AS in_dimension,
       coalesce(posts, 0) AS posts, coalesce(earned, 0) AS engagement,
       coalesce(written, 0) AS comments_written, coalesce(targets, 0) AS posts_commented,
       first_active, last_active, coalesce(dates, 0) AS active_days
FROM everyone
LEFT JOIN posted USING (user_id) LEFT JOIN commented USING (user_id)
LEFT JOIN active USING (user_id)
WHERE user_id IS NOT NULL
"""

RETENTION_BY_COHORT = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (SELECT user_id, date_trunc('month', min(user_created_date))::DATE AS cohort_month
          FROM wh_engagement GROUP BY user_id))
SELECT cohort_month, date_diff('month', cohort_month, active_at::DATE)::INT AS month_offset,
       cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM cohorts JOIN ({_ACTIVITY}) USING (user_id)
WHERE active_at >= cohort_month
GROUP BY cohort_month, month_offset, cohort_users
"""

ACTIVE_USERS_BY_DAY = f"""
WITH days AS (
    SELECT *, min(active_on) OVER (PARTITION BY user_id) AS first_on
    FROM (SELECT DISTINCT user_id, active_at::DATE AS active_on FROM ({_ACTIVITY})))
SELECT activity_date, count(*) FILTER (active_on = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, count(*) FILTER (first_on = activity_date) AS new_users
FROM (SELECT DISTINCT active_on AS activity_date FROM days)
JOIN days ON active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

# Comments

FIRST_REPLIES = f"""
SELECT posts.post_id, author_id, posted_at, comment_timestamp AS first_comment_at,
       user_id AS first_commenter_id,
       (epoch_us(comment_timestamp) - epoch_us(posted_at)) // 1000000 AS delay_seconds
FROM ({_TIMESTAMPED_POSTS}) AS posts
LEFT JOIN wh_comment
    ON wh_comment.post_id = posts.post_id AND user_id <> author_id
        AND comment_timestamp >= posted_at
QUALIFY row_number() OVER (PARTITION BY posts.post_id ORDER BY comment_timestamp, user_id) = 1
"""


def sessionize_comments_sql(key: str) -> str:
    """Return SQL that assigns comments session numbers per ``key``, with a 30-minute timeout."""
    window = f"(PARTITION BY {key} ORDER BY comment_timestamp)"
    return f"""
    SELECT *, (count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER {window})::INT
               AS run
    FROM (SELECT *, comment_timestamp - lag(comment_timestamp) OVER {window} AS pause
          FROM ({DISTINCT_COMMENTS}) WHERE {key} IS NOT NULL AND comment_timestamp IS NOT NULL)
    """


COMMENT_SESSIONS = f"""
SELECT user_id, run AS session_number, min(comment_timestamp) AS started_at,
       max(comment_timestamp) AS ended_at, count(*) AS comments, count(DISTINCT post_id) AS posts
FROM ({sessionize_comments_sql("user_id")}) GROUP BY ALL
"""

PEAK_COMMENT_HOURS = f"""
WITH windows AS (
    SELECT *, count(*) OVER (PARTITION BY post_id ORDER BY epoch_us(comment_timestamp)
                             RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS inside
    FROM ({DISTINCT_COMMENTS}) WHERE post_id IS NOT NULL AND comment_timestamp IS NOT NULL)
SELECT post_id, count(*) AS comments, max(inside) AS peak_comments,
       first(comment_timestamp ORDER BY inside DESC, comment_timestamp) AS peak_start
FROM windows GROUP BY post_id
"""

# History

_PROFILE_SNAPSHOTS = f"""
SELECT {PROFILE_PROJECTION}, exported_at FROM user_records WHERE user_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY user_id, exported_at)
"""

PROFILE_VERSIONS = f"""
WITH changes AS (
    FROM ({_PROFILE_SNAPSHOTS})
    QUALIFY (username, name, gender, email, age) IS DISTINCT FROM
        lag((username, name, gender, email, age)) OVER (PARTITION BY user_id ORDER BY exported_at))
SELECT user_id, (row_number() OVER in_order)::INT AS version, username, name, gender, email, age,
       exported_at AS valid_from, lead(exported_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY exported_at)
"""

EXPORTED_COUNTS = f"""
SELECT post.post_id, user_id, exported_at, record_id, post_number,
       {total_exported_reactions("post.reactions")} AS reactions, coalesce(post.shares, 0) AS shares,
       coalesce(len(post.comments), 0) AS comments
FROM ({EXPORTED_POSTS}) WHERE post.post_id IS NOT NULL
"""

COUNT_DELTAS = f"""
WITH latest AS (
    FROM ({EXPORTED_COUNTS})
    QUALIFY row_number() OVER (
        PARTITION BY post_id, exported_at ORDER BY record_id DESC, post_number DESC) = 1)
SELECT post_id, exported_at, reactions, shares, comments,
       lag(exported_at) OVER in_order AS previous_exported_at,
       reactions - lag(reactions) OVER in_order AS reactions_change,
       shares - lag(shares) OVER in_order AS shares_change,
       comments - lag(comments) OVER in_order AS comments_change
FROM latest WINDOW in_order AS (PARTITION BY post_id ORDER BY exported_at)
"""

COMMENTS_WITH_PROFILES = f"""
SELECT post_id, written.user_id, comment_timestamp, exported_at AS profile_exported_at,
       username, gender, age
FROM (SELECT DISTINCT post_id, user_id, comment_timestamp FROM ({COMMENT_DIM})) AS written
ASOF LEFT JOIN ({_PROFILE_SNAPSHOTS}) AS snapshots
    ON written.user_id = snapshots.user_id AND comment_timestamp >= exported_at
WHERE post_id IS NOT NULL AND written.user_id IS NOT NULL AND comment_timestamp IS NOT NULL
"""
