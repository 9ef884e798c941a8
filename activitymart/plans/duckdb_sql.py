"""Independent DuckDB SQL reference queries that give the batch jobs' expected results in tests.

Each query expects the tables of a data folder to be registered as views with the same names.
"""

from activitymart.functions.duckdb_sql import (
    parse_timestamp,
    strip_whitespace,
    parse_integer,
)
from activitymart.schema import (
    CALENDAR,
    COMMENT,
    COUNT_COLUMNS,
    ENGAGEMENT,
    POST,
    REACTION_KINDS,
    STAR_TABLES,
    USER,
    StarTable,
)


def _union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _format_per_kind(template: str) -> str:
    return ", ".join(template.format(kind=kind) for kind in REACTION_KINDS)


# Flattening and the star schema

EXPORTED_POSTS = """
SELECT * EXCLUDE (posts), generate_subscripts(posts, 1)::INT AS post_number, unnest(posts) AS post
FROM user_records
"""

EXPORTED_COMMENTS = f"""
SELECT record_id, exported_at, post.post_id, unnest(post.comments) AS entry FROM ({EXPORTED_POSTS})
"""

FLAT_POSTS = f"""
SELECT record_id, coalesce(post_number, 0) AS post_number, age,
       {parse_timestamp("date_created")} AS date_created, email, gender, name, user_id, username,
       post.post_id, post.location AS post_location, post.post_text,
       post.reactions AS post_reaction, post.shares AS no_post_shares, post.tags AS post_tags,
       {parse_timestamp("post.timestamp")} AS post_timestamp, post.comments AS post_comments
FROM user_records
LEFT JOIN (SELECT record_id, post_number, post FROM ({EXPORTED_POSTS})) USING (record_id)
"""

PROFILE_PROJECTION = (
    f"""user_id, username, name, gender, email, {parse_integer("age")} AS age"""
)

USER_DIM = f"SELECT DISTINCT {PROFILE_PROJECTION} FROM user_records"

POSTS_WITH_LOCATION = f"""
SELECT exported_at, record_id, post_number,
       post.post_id, post.post_text, post.location AS post_location, post.tags AS post_tags
FROM ({EXPORTED_POSTS})
WHERE coalesce(post.post_id, post.post_text, post.location) IS NOT NULL OR post.tags IS NOT NULL
"""

POST_DIM = (
    f"SELECT post_id, post_text, post_location, post_tags FROM ({POSTS_WITH_LOCATION})"
)

_COMMENT_ID = """
sha256(concat_ws('||', user_id, post_id, coalesce(comment_timestamp::VARCHAR, 'null')))
"""

COMMENT_DIM = f"""
SELECT *, {_COMMENT_ID} AS comment_id
FROM (SELECT post_id, entry.comment AS comment_text, entry.user_id,
             {parse_timestamp("entry.timestamp")} AS comment_timestamp
      FROM ({EXPORTED_COMMENTS}))
"""

_KEYED_POSTS = f"""
SELECT post.post_id, user_id, {parse_timestamp("post.timestamp")} AS post_timestamp,
       {parse_timestamp("date_created")} AS user_created_date, post.shares, post.tags,
       len(post.tags) AS tag_count, post.comments, len(post.comments) AS comment_count,
       list_sort(map_entries(post.reactions)) AS reactions,
       {_format_per_kind("post.reactions['{kind}'] AS n_{kind}")}, exported_at, record_id, post_number
FROM ({EXPORTED_POSTS})
WHERE post.post_id IS NOT NULL AND user_id IS NOT NULL
"""
_ALL_POSTS = (
    f"SELECT * EXCLUDE (exported_at, record_id, post_number) FROM ({_KEYED_POSTS})"
)
_ENGAGED_POSTS = f"{_ALL_POSTS} WHERE comments IS NOT NULL AND len(reactions) > 0"

_FACT_COLUMNS = f"""
post_id, user_id, post_timestamp, user_created_date, coalesce(shares, 0) AS no_post_shares,
{_format_per_kind("coalesce(n_{kind}, 0)::BIGINT AS {kind}_reaction_count")},
coalesce(comment_count, 0)::BIGINT AS comments_count, coalesce(tag_count, 0)::INT AS tags_count
"""


def _merged_fact_sql(posts_sql: str) -> str:
    group_keys = (
        "post_id, user_id, post_timestamp, user_created_date, shares, tags, tag_count"
    )
    return f"""
    WITH once AS (SELECT DISTINCT * FROM ({posts_sql})),
    pages AS (
        SELECT {group_keys}, comments, comment_count, {_format_per_kind("sum(n_{kind}) AS n_{kind}")}
        FROM once GROUP BY ALL),
    merged AS (
        SELECT {group_keys}, {_format_per_kind("n_{kind}")}, sum(comment_count) AS comment_count
        FROM pages GROUP BY ALL)
    SELECT {_FACT_COLUMNS} FROM merged
    """


ENGAGEMENT_FACT = _merged_fact_sql(_ENGAGED_POSTS)
ENGAGEMENT_FACT_OF_ALL_POSTS = _merged_fact_sql(_ALL_POSTS)

_LATEST_POSTS = f"""
FROM ({_KEYED_POSTS})
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY exported_at DESC, record_id DESC, post_number DESC) = 1
"""

REACTION_FACT = f"""
SELECT post_id, user_id, exported_at, entry.key AS kind, coalesce(entry.value, 0) AS reaction_count
FROM (SELECT *, unnest(reactions) AS entry FROM ({_LATEST_POSTS}))
"""

_CALENDAR_COLUMNS = """
datetime, datetime::DATE AS date, year(datetime)::INT AS year, month(datetime)::INT AS month,
day(datetime)::INT AS day, (dayofweek(datetime) + 1)::INT AS weekday,
monthname(datetime) AS month_name, quarter(datetime)::INT AS quarter,
hour(datetime)::INT AS hour, minute(datetime)::INT AS minute
"""


def _calendar_sql(posts_sql: str, comments_sql: str) -> str:
    return f"""
    SELECT {_CALENDAR_COLUMNS}
    FROM (SELECT unnest([post_timestamp, user_created_date]) AS datetime FROM ({posts_sql})
          UNION SELECT comment_timestamp FROM ({comments_sql}))
    """


CALENDAR_DIM = _calendar_sql(_ENGAGED_POSTS, COMMENT_DIM)

_SQL_BY_TABLE = {
    USER: USER_DIM,
    POST: POST_DIM,
    COMMENT: COMMENT_DIM,
    CALENDAR: CALENDAR_DIM,
    ENGAGEMENT: ENGAGEMENT_FACT,
}

STAR_SUMMARY = _union_all(f"""
    WITH built AS ({_SQL_BY_TABLE[table]})
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM built)) AS distinct_rows,
           count(DISTINCT {table.key}) AS distinct_keys,
           count(*) - count({table.key}) AS null_key_rows
    FROM built
    """ for table in STAR_TABLES)


def _rule_violations_sql(table: StarTable) -> str:
    duplicate_count = "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM built))"
    checks = [("duplicates", "*", duplicate_count)]
    checks += [
        ("nulls", name, f"count(*) - count({name})") for name in table.rules.not_null
    ]
    checks += [
        ("negatives", name, f"count(*) FILTER ({name} < 0)")
        for name in table.rules.non_negative
    ]
    checks_sql = _union_all(
        f"""SELECT '{check}' AS check_name, '{column}' AS column_name,
                   {violations} AS violations, count(*) AS total_rows FROM built"""
        for check, column, violations in checks
    )
    return f"""
    WITH built AS MATERIALIZED ({_SQL_BY_TABLE[table]})
    SELECT '{table.name}' AS table_name, *, violations = 0 AS passed FROM ({checks_sql})
    """


RULE_VIOLATIONS = _union_all(map(_rule_violations_sql, STAR_TABLES))

# Raw JSON

_LATEST_UPLOADS = """
SELECT *, count(*) OVER (PARTITION BY object_name) AS uploads FROM export_files
QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY uploaded_at DESC, file_id DESC) = 1
"""

STAGED_DOCUMENTS = f"""
SELECT object_name, file_id, uploaded_at, uploads, strlen(content) AS byte_count,
       sha256(content) AS content_sha256
FROM ({_LATEST_UPLOADS})
"""

_RECORD_JSON_SCHEMA = """{
    "user_id": "VARCHAR", "username": "VARCHAR", "name": "VARCHAR", "gender": "VARCHAR",
    "email": "VARCHAR", "age": "VARCHAR", "date_created": "VARCHAR",
    "posts": [{"post_id": "VARCHAR", "post_text": "VARCHAR", "location": "VARCHAR",
               "shares": "BIGINT", "timestamp": "VARCHAR", "tags": ["VARCHAR"],
               "reactions": "MAP(VARCHAR, INTEGER)",
               "comments": [{"comment": "VARCHAR", "user_id": "VARCHAR", "timestamp": "VARCHAR"}]}]
}"""
_CONTAINER_TYPES = {
    "$.posts": "ARRAY",
    "$.posts[*]": "OBJECT",
    "$.posts[*].tags": "ARRAY",
    "$.posts[*].reactions": "OBJECT",
    "$.posts[*].comments": "ARRAY",
    "$.posts[*].comments[*]": "OBJECT",
}
_NUMERIC_TYPES = {"$.posts[*].shares": "BIGINT", "$.posts[*].reactions.*": "INT"}


def _schema_check_sql(record: str) -> str:
    def no_violations_sql(path: str, invalid_condition: str) -> str:
        extracted = f"json_extract({record}, '{path}')"
        values = extracted if "*" in path else f"[{extracted}]"
        return f"len(list_filter({values}, lambda v: json_type(v) <> 'NULL' AND {invalid_condition})) = 0"

    checks = [f"json_type({record}) = 'OBJECT'"]
    checks += [
        no_violations_sql(path, f"json_type(v) <> '{dtype}'")
        for path, dtype in _CONTAINER_TYPES.items()
    ]
    checks += [
        no_violations_sql(path, f"{parse_integer('v::VARCHAR', dtype)} IS NULL")
        for path, dtype in _NUMERIC_TYPES.items()
    ]
    return f"coalesce({' AND '.join(checks)}, false)"


def _accepted_records_sql(uploads_sql: str) -> str:
    return f"""
    WITH lists AS (
        SELECT file_id, json_extract(if(json_valid(content), content, '[]'), '$[*]') AS items
        FROM ({uploads_sql})),
    items AS (
        SELECT file_id, generate_subscripts(items, 1)::INT AS record_number, unnest(items) AS item
        FROM lists),
    accepted AS (
        SELECT * FROM items QUALIFY bool_and({_schema_check_sql("item")}) OVER (PARTITION BY file_id))
    SELECT file_id, record_number, unnest(json_transform(item, '{_RECORD_JSON_SCHEMA}')) FROM accepted
    """


DOCUMENT_RECORDS = f"""
SELECT * EXCLUDE (posts), coalesce(len(posts), 0)::INT AS post_count,
       coalesce(list_sum([len(post.comments) FOR post IN posts]), 0)::BIGINT AS comment_count
FROM ({_accepted_records_sql("FROM export_files")})
"""

PARSED_LINES = f"""
SELECT line_id, payload, status,
       if(status = 'accepted', json_transform(item, '{_RECORD_JSON_SCHEMA}'), NULL) AS record
FROM (SELECT *, CASE WHEN {_schema_check_sql("item")} THEN 'accepted'
                     WHEN json_type(item) = 'OBJECT' THEN 'mistyped'
                     ELSE 'malformed' END AS status
      FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON AS item
            FROM export_lines))
"""

LINE_STATUSES = f"""
SELECT line_id, status, record.user_id, record.age,
       if(status = 'accepted', coalesce(len(record.posts), 0), NULL)::INT AS post_count,
       if(status = 'accepted', NULL, payload) AS corrupt_text
FROM ({PARSED_LINES})
"""

# Legacy text feed

LEGACY_REACTIONS = rf"""
WITH lists AS (
    SELECT row_id, post_id, string_split(trim(post_reaction, '{{}}'), ',') AS entries
    FROM legacy_posts),
entries AS (
    SELECT row_id, post_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM lists),
pairs AS (
    SELECT row_id, post_id, place,
           {strip_whitespace("regexp_extract(entry, '^[^=:]*')")} AS kind,
           {strip_whitespace("regexp_replace(entry, '^[^=:]*[=:]', '')")} AS amount
    FROM entries WHERE regexp_matches(entry, '[=:]'))
SELECT row_id, kind, post_id, {parse_integer("amount")} AS reaction_count
FROM pairs
QUALIFY bool_and(regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
        OVER (PARTITION BY row_id)
    AND place = max(place) OVER (PARTITION BY row_id, kind)
"""

_COMMENT_ENTRY_PATTERN = r"(?s)\{comment=(.*?), user_id=([^,}]*), timestamp=([^,}]*)\}"

LEGACY_COMMENT_DIM = f"""
WITH lists AS (
    SELECT row_id, post_id, regexp_extract_all(post_comments, '{_COMMENT_ENTRY_PATTERN}') AS entries
    FROM legacy_posts),
entries AS (
    SELECT row_id, generate_subscripts(entries, 1)::INT AS comment_number, post_id,
           regexp_extract(unnest(entries), '{_COMMENT_ENTRY_PATTERN}', ['body', 'writer', 'sent']) AS entry
    FROM lists),
typed AS (
    SELECT row_id, comment_number, post_id, nullif(entry.body, 'null') AS comment_text,
           nullif(entry.writer, 'null') AS user_id, {parse_timestamp("entry.sent")} AS comment_timestamp
    FROM entries)
SELECT *, {_COMMENT_ID} AS comment_id FROM typed
"""

LEGACY_TAGS = f"""
SELECT row_id, post_id,
       CASE WHEN post_tags <> 'NULL' AND trim(bare, ' ') <> ''
            THEN [{strip_whitespace("piece")} FOR piece IN string_split(bare, ',')]
            ELSE [] END AS tags,
       len(tags)::INT AS tags_count
FROM (SELECT *, replace(replace(post_tags, '[', ''), ']', '') AS bare FROM legacy_posts)
"""

LEGACY_POST_DIM = f"""
FROM (SELECT post_id, nullif(post_text, 'NULL') AS post_text,
             nullif(post_location, 'NULL') AS post_location,
             if(post_tags <> 'NULL', [nullif(tag, 'null') FOR tag IN tags], NULL) AS post_tags
      FROM legacy_posts JOIN (SELECT row_id, tags FROM ({LEGACY_TAGS})) USING (row_id))
WHERE coalesce(post_id, post_text, post_location) IS NOT NULL OR post_tags IS NOT NULL
"""

LEGACY_ENGAGEMENT_FACT = _merged_fact_sql(f"""
    SELECT post_id, user_id, {parse_timestamp("post_timestamp")} AS post_timestamp,
           {parse_timestamp("date_created")} AS user_created_date,
           {parse_integer("no_post_shares", "BIGINT")} AS shares, post_tags AS tags, tag_count,
           post_comments AS comments, coalesce(comment_count, 0) AS comment_count,
           post_reaction AS reactions, {_format_per_kind("n_{kind}")}
    FROM legacy_posts
    JOIN (SELECT row_id, {_format_per_kind("max(reaction_count) FILTER (kind = '{kind}') AS n_{kind}")}
          FROM ({LEGACY_REACTIONS}) GROUP BY row_id) USING (row_id)
    JOIN (SELECT row_id, tags_count AS tag_count FROM ({LEGACY_TAGS})) USING (row_id)
    LEFT JOIN (SELECT row_id, count(*) AS comment_count FROM ({LEGACY_COMMENT_DIM}) GROUP BY row_id)
        USING (row_id)
    WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND post_comments <> 'NULL'
    """)

# Loads and merges


def _appended_rows_sql(table: StarTable) -> str:
    return f"SELECT * FROM ({_SQL_BY_TABLE[table]}) ANTI JOIN {table.warehouse_name} USING ({table.key})"


def _after_load_sql(table: StarTable) -> str:
    existing_sql = f"SELECT *, false AS is_new FROM {table.warehouse_name}"
    return _union_all(
        [existing_sql, f"SELECT *, true FROM ({_appended_rows_sql(table)})"]
    )


USERS_AFTER_LOAD = _after_load_sql(USER)
FACTS_AFTER_LOAD = _after_load_sql(ENGAGEMENT)
APPENDED_POSTS = _appended_rows_sql(POST)
APPENDED_COMMENTS = _appended_rows_sql(COMMENT)
APPENDED_CALENDAR = _appended_rows_sql(CALENDAR)


def _load_summary_sql(sql_by_table: dict[StarTable, str]) -> str:
    return _union_all(f"""
        WITH offered AS MATERIALIZED ({batch_sql}),
        appended AS (FROM offered ANTI JOIN {table.warehouse_name} USING ({table.key}))
        SELECT '{table.name}' AS table_name,
               (SELECT count(*) FROM {table.warehouse_name}) AS rows_before,
               (SELECT count(*) FROM offered) AS batch_rows,
               (SELECT count(*) FROM appended) AS appended_rows,
               count(*) AS rows_after, count(DISTINCT {table.key}) AS keys_after
        FROM (FROM {table.warehouse_name} UNION ALL FROM appended)
        """ for table, batch_sql in sql_by_table.items())


LOAD_SUMMARY = _load_summary_sql(_SQL_BY_TABLE)

LEGACY_LOAD_SUMMARY = _load_summary_sql(
    {
        POST: LEGACY_POST_DIM,
        COMMENT: f"SELECT * EXCLUDE (row_id, comment_number) FROM ({LEGACY_COMMENT_DIM})",
        CALENDAR: _calendar_sql(LEGACY_ENGAGEMENT_FACT, LEGACY_COMMENT_DIM),
        ENGAGEMENT: LEGACY_ENGAGEMENT_FACT,
    }
)


def _with_records_cte(records_sql: str, query: str) -> str:
    return f"""
    WITH user_records AS MATERIALIZED (
        SELECT *, row_number() OVER () AS record_id, NULL::TIMESTAMP AS exported_at
        FROM ({records_sql}))
    FROM ({query})
    """


def with_export_lines_cte(query: str, predicate: str = "true") -> str:
    """Wrap a ``user_records`` query to read the accepted ``export_lines`` matching ``predicate``."""
    accepted_sql = (
        f"SELECT unnest(record) FROM ({PARSED_LINES}) WHERE status = 'accepted'"
    )
    return _with_records_cte(f"{accepted_sql} AND {predicate}", query)


_RUN_SUMMARY = f"""
SELECT table_name, batch_rows AS built_rows, appended_rows, rows_after AS final_rows,
       keys_after AS final_keys
FROM ({LOAD_SUMMARY})
"""
ETL_SUMMARY = _with_records_cte(_accepted_records_sql(_LATEST_UPLOADS), _RUN_SUMMARY)
LINES_ETL_SUMMARY = with_export_lines_cte(_RUN_SUMMARY)

NEW_ROWS_BY_KEY = _union_all(f"""
    SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS key_value, count(*) AS new_rows
    FROM ({_appended_rows_sql(table)}) GROUP BY key_value
    """ for table in STAR_TABLES)

SKIPPED_CHANGES = _union_all(f"""
    SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS key_value,
           stored_versions, skipped_versions
    FROM (SELECT {table.key}, count(*) AS stored_versions
          FROM (SELECT DISTINCT * FROM {table.warehouse_name}) GROUP BY ALL)
    JOIN (SELECT {table.key}, count(*) AS skipped_versions
          FROM (({_SQL_BY_TABLE[table]}) EXCEPT FROM {table.warehouse_name}) GROUP BY ALL)
    USING ({table.key})
    """ for table in STAR_TABLES)

THREE_RUN_SUMMARY = _union_all(f"""
    WITH complete AS MATERIALIZED ({_SQL_BY_TABLE[table]}),
    early_records AS (FROM user_records WHERE exported_at < '2024-08-15'),
    early AS MATERIALIZED (WITH user_records AS (FROM early_records) FROM ({_SQL_BY_TABLE[table]})),
    runs(run_number, batch_rows, appended_rows) AS (
        SELECT 1, count(*), count(*) FROM early
        UNION ALL
        SELECT 2, count(*), (SELECT count(*) FROM complete ANTI JOIN early USING ({table.key}))
        FROM complete
        UNION ALL
        SELECT 3, count(*), count(*) - count({table.key}) FROM complete)
    SELECT run_number, '{table.name}' AS table_name, batch_rows, appended_rows,
           (sum(appended_rows) OVER (ORDER BY run_number))::BIGINT AS rows_after
    FROM runs
    """ for table in STAR_TABLES)

STRICT_POST_OUTCOMES = f"""
SELECT * EXCLUDE (exported_at),
       CASE WHEN post_id IS NULL THEN 'rejected'
            WHEN post_id IN (SELECT post_id FROM wh_post) THEN 'known'
            WHEN row_number() OVER (
                PARTITION BY post_id ORDER BY exported_at, record_id, post_number) = 1
            THEN 'appended'
            ELSE 'repeat' END AS outcome
FROM ({POSTS_WITH_LOCATION})
"""

USER_REFRESH_OUTCOMES = f"""
WITH fresh AS ({USER_DIM}),
differing AS ((FROM wh_user EXCEPT FROM fresh) UNION (FROM fresh EXCEPT FROM wh_user))
SELECT user_id, coalesce(earlier, 0) AS rows_before, coalesce(later, 0) AS rows_after,
       CASE WHEN earlier IS NULL THEN 'added'
            WHEN later IS NULL THEN 'removed'
            WHEN user_id IN (SELECT user_id FROM differing) THEN 'changed'
            ELSE 'same' END AS outcome
FROM (SELECT user_id, count(*) AS earlier FROM wh_user GROUP BY user_id)
FULL JOIN (SELECT user_id, count(*) AS later FROM fresh GROUP BY user_id) USING (user_id)
WHERE user_id IS NOT NULL
"""


def _after_merge_sql(table: StarTable, latest_sql: str) -> str:
    target, key = table.warehouse_name, table.key
    return f"""
    WITH latest AS ({latest_sql})
    SELECT *, if({key} IN (SELECT {key} FROM {target}), 'replaced', 'inserted') AS merge_action
    FROM latest
    UNION ALL
    SELECT *, 'kept' FROM {target} ANTI JOIN latest USING ({key})
    """


USERS_AFTER_MERGE = _after_merge_sql(
    USER,
    f"""
    SELECT {PROFILE_PROJECTION} FROM user_records WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, record_id DESC) = 1
    """,
)

FACTS_AFTER_MERGE = _after_merge_sql(
    ENGAGEMENT, f"SELECT {_FACT_COLUMNS} FROM ({_LATEST_POSTS})"
)

# Maintenance and audits

MISSING_CALENDAR_ROWS = f"""
SELECT {_CALENDAR_COLUMNS}
FROM (SELECT post_timestamp AS datetime FROM wh_engagement
      UNION SELECT user_created_date FROM wh_engagement
      UNION SELECT comment_timestamp FROM wh_comment
      EXCEPT SELECT datetime FROM wh_calendar)
WHERE datetime IS NOT NULL
"""

COMPACTED_MONTHS = """
SELECT coalesce(strftime(comment_timestamp, '%Y-%m'), 'unknown') AS month_key,
       count(*) AS rows_before, count(DISTINCT wh_comment) AS rows_after,
       count(DISTINCT comment_id) AS comment_ids,
       min(comment_timestamp) AS first_at, max(comment_timestamp) AS last_at
FROM wh_comment GROUP BY month_key
"""

_NEGATIVE_COLUMN_NAMES = ", ".join(
    f"if({name} < 0, '{name}', NULL)" for name in COUNT_COLUMNS
)

INVALID_FACTS = f"""
SELECT *, list_sort(list_distinct([{_NEGATIVE_COLUMN_NAMES}])) AS negative_columns
FROM (SELECT *, count(*) AS copies FROM wh_engagement GROUP BY ALL)
WHERE copies > 1 OR len(negative_columns) > 0
"""

REACTION_KIND_TOTALS = f"""
SELECT date_trunc('month', exported_at)::DATE AS export_month, entry.key AS kind,
       count(*) AS entries, count(*) - count(entry.value) AS null_entries,
       count(DISTINCT post_id) AS posts, coalesce(sum(entry.value), 0)::BIGINT AS total,
       bool_or(entry.key IN {REACTION_KINDS}) AS in_fact
FROM (SELECT exported_at, post.post_id, unnest(map_entries(post.reactions)) AS entry
      FROM ({EXPORTED_POSTS}))
GROUP BY ALL
"""

EXCLUDED_POSTS = f"""
WITH judged AS (
    SELECT record_id, post_number, post.post_id, user_id,
           CASE WHEN post.post_id IS NULL THEN 'no_post_id'
                WHEN user_id IS NULL THEN 'no_user_id'
                WHEN coalesce(cardinality(post.reactions), 0) = 0 THEN 'no_reactions'
                WHEN post.comments IS NULL THEN 'no_comments' END AS reason
    FROM ({EXPORTED_POSTS}))
SELECT *, coalesce(post_id IN (SELECT post_id FROM ({ENGAGEMENT_FACT})), false) AS in_fact_anyway
FROM judged WHERE reason IS NOT NULL
"""

CONVERSION_FAILURES = f"""
WITH raw(record_id, field_name, raw_value) AS (
    SELECT record_id, 'age', age FROM user_records
    UNION ALL SELECT record_id, 'date_created', date_created FROM user_records
    UNION ALL SELECT record_id, 'post_timestamp', post.timestamp FROM ({EXPORTED_POSTS})
    UNION ALL SELECT record_id, 'comment_timestamp', entry.timestamp FROM ({EXPORTED_COMMENTS})),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY field_name) AS field_values
    FROM raw WHERE raw_value IS NOT NULL)
SELECT field_name, raw_value, count(*) AS occurrences, count(DISTINCT record_id) AS records,
       field_values
FROM counted
WHERE if(field_name = 'age', {parse_integer("raw_value")} IS NULL, {parse_timestamp("raw_value")} IS NULL)
GROUP BY ALL
"""

DUPLICATE_KEYS = _union_all(f"""
    SELECT '{table.warehouse_name}' AS table_name, {table.key} AS key_value, count(*) AS row_count,
           count(DISTINCT whole_row) AS versions, count(DISTINCT whole_row) > 1 AS conflicting
    FROM {table.warehouse_name} AS whole_row WHERE {table.key} IS NOT NULL
    GROUP BY {table.key} HAVING count(*) > 1
    """ for table in (USER, POST, COMMENT, ENGAGEMENT))

ORPHAN_KEYS = _union_all(
    f"""
    SELECT '{table.name}_{dimension.name}' AS link_name, {dimension.key} AS key_value,
           count(*) AS row_count, min({timestamp_column}) AS first_at, max({timestamp_column}) AS last_at
    FROM {table.warehouse_name} ANTI JOIN {dimension.warehouse_name} USING ({dimension.key})
    WHERE {dimension.key} IS NOT NULL GROUP BY {dimension.key}
    """
    for table, timestamp_column in (
        (ENGAGEMENT, "post_timestamp"),
        (COMMENT, "comment_timestamp"),
    )
    for dimension in (USER, POST)
)

STALE_COMMENT_COUNTS = """
SELECT post_id, fact_comments, coalesce(found, 0) AS stored_comments,
       stored_comments - coalesce(fact_comments, 0) AS difference,
       CASE WHEN fact_comments IS NULL THEN 'not_in_fact'
            WHEN difference > 0 THEN 'fact_behind' ELSE 'fact_ahead' END AS finding
FROM (SELECT post_id, max(comments_count) AS fact_comments FROM wh_engagement GROUP BY post_id)
FULL JOIN (SELECT post_id, count(DISTINCT comment_id) AS found FROM wh_comment GROUP BY post_id)
    USING (post_id)
WHERE post_id IS NOT NULL AND difference <> 0
"""
