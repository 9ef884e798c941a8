"""DuckDB reference queries that give the expected results of some corpus jobs in tests."""

PAGE_RECORDS = """
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM (SELECT *, if(payload_bytes < 1000, page_id, max(page_id) OVER (PARTITION BY payload))
                AS original
      FROM (SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
                   sha1(payload) AS payload_digest
            FROM pages))
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, generate_subscripts(parts, 1) AS position, unnest(parts) AS line
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''))),
spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 5 AS goes FROM lines GROUP BY 1),
cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes) AS rest,
           count(*) AS lines, count(*) FILTER (goes) AS removed
    FROM lines JOIN spread USING (trimmed) GROUP BY doc_id)
SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(lines, 0) AS n_lines,
       coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[start : start + 2], ' ')
                                    FOR start IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS near, other.doc_id AS far
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY near, far, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS near FROM documents
    UNION SELECT doc_id, far FROM reached JOIN links USING (near))
SELECT doc_id, n_shingles, min(near) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
