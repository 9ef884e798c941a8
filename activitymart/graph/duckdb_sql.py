"""DuckDB reference queries that give the expected results of the graph reports in tests.

The iterative algorithms are tested against plain Python implementations instead.
"""

from activitymart.reports.duckdb_sql import DISTINCT_COMMENTS, POST_SUMMARIES

INTERACTIONS = f"""
SELECT user_id AS commenter_id, author_id, post_id, comment_timestamp
FROM ({DISTINCT_COMMENTS}) JOIN ({POST_SUMMARIES}) USING (post_id)
WHERE user_id <> author_id
"""

COMMENT_EDGES = f"""
WITH edges AS (
    SELECT commenter_id, author_id, count(*) AS comments, count(DISTINCT post_id) AS posts,
           min(comment_timestamp) AS first_at, max(comment_timestamp) AS last_at
    FROM ({INTERACTIONS}) GROUP BY ALL)
SELECT edges.*, coalesce(back.comments, 0) AS comments_back
FROM edges LEFT JOIN edges AS back
    ON back.commenter_id = edges.author_id AND back.author_id = edges.commenter_id
"""

SIMILAR_AUTHORS = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY author_id) AS audience
    FROM (SELECT DISTINCT commenter_id, author_id FROM ({INTERACTIONS}))),
pairs AS (
    SELECT a.author_id, b.author_id AS other_author_id, count(*) AS shared_commenters,
           count(*) / (min(a.audience + b.audience) - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b
        ON a.commenter_id = b.commenter_id AND a.author_id <> b.author_id
    GROUP BY a.author_id, b.author_id HAVING count(*) >= 2)
SELECT author_id,
       (row_number() OVER (PARTITION BY author_id ORDER BY similarity DESC, other_author_id))::INT
           AS place,
       other_author_id, shared_commenters, similarity
FROM pairs QUALIFY place <= 5
"""
