"""Reference SQL (DuckDB dialect) for the lookup-log and merge operators.

Views are named after the corpus tables.  DuckDB exposes JSON types, so the
rules "a JSON integer or a string of ASCII digits" and "absent or null" are
written out directly.
"""

# A run of the white space Python's str.split() splits on (RE2's \\s is ASCII only).
WS_RUN = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

LATEST = """
latest AS (
  SELECT seq, request_title, status, body, fetched_at, attempts FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY fetched_at DESC) AS rn,
           count(*) OVER (PARTITION BY seq) AS attempts
    FROM (SELECT DISTINCT * FROM responses)
  ) WHERE rn = 1
)"""

DECODED = LATEST + """,
parsed AS (
  SELECT seq, request_title, status, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j0
  FROM latest
),
decoded AS (
  SELECT seq, request_title, status, body, CASE WHEN json_type(j0) = 'ARRAY' THEN j0 END AS j FROM parsed
),
sized AS (SELECT *, CAST(json_array_length(j) AS BIGINT) AS n FROM decoded)"""

# Typed fields of one record: strings only when the JSON value is a string.
RECORD_FIELDS = """
  CASE WHEN json_type(rec->'author') = 'VARCHAR' THEN rec->>'author' END AS author,
  CASE WHEN json_type(rec->'title') = 'VARCHAR' THEN rec->>'title' END AS title,
  json_type(rec->'linecount') AS lc_type, rec->>'linecount' AS lc_raw,
  CASE WHEN json_type(rec->'lines') = 'ARRAY' THEN CAST(rec->'lines' AS VARCHAR[]) END AS lines"""

# A JSON integer, or a string of ASCII digits, that fits an INT.
LINE_COUNT = """CASE WHEN lc_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(lc_raw AS INTEGER)
     WHEN lc_type = 'VARCHAR' AND regexp_full_match(lc_raw, '[0-9]+') THEN TRY_CAST(lc_raw AS INTEGER) END"""

KNOWN_NAMES = """
known AS (SELECT author_name FROM authors UNION SELECT author_name FROM author_catalog WHERE author_name IS NOT NULL)"""

STORED_TITLES = """
stored AS (SELECT poem_title AS t FROM poems UNION SELECT source_title FROM poems WHERE source_title IS NOT NULL)"""

CLASSIFIED = f"""
{DECODED},
{KNOWN_NAMES},
{STORED_TITLES},
recs AS (SELECT seq, request_title, status, n, j->0 AS rec FROM sized),
fields AS (SELECT seq, request_title, status, n, {RECORD_FIELDS} FROM recs),
stage AS (
  SELECT *, {LINE_COUNT} AS line_count,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN n IS NULL THEN 'not_json_array'
         WHEN n <> 1 THEN 'not_single_match'
         WHEN author IS NULL OR title IS NULL OR lc_type IS NULL OR lc_type = 'NULL' OR lines IS NULL THEN 'missing_field'
         WHEN ({LINE_COUNT}) IS NULL THEN 'bad_linecount'
         WHEN author NOT IN (SELECT author_name FROM known) THEN 'unknown_author'
    END AS early
  FROM fields
),
firsts AS (
  SELECT title, min(seq) AS first_seq FROM stage
  WHERE early IS NULL AND title NOT IN (SELECT t FROM stored) GROUP BY title
),
classified AS (
  SELECT s.seq, s.request_title, s.author, s.title, s.line_count, s.lines,
         coalesce(s.early, CASE WHEN f.first_seq IS NOT NULL AND f.first_seq = s.seq THEN 'accepted'
                                ELSE 'duplicate_title' END) AS outcome
  FROM stage s LEFT JOIN firsts f ON s.title = f.title
)"""

DEDUPE_RESPONSES = f"""
WITH {LATEST}
SELECT seq, request_title, status, body, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at, attempts
FROM latest
"""

PARSE_POEM_RESPONSES = f"""
WITH {DECODED},
elems AS (
  SELECT seq, CAST(i AS INTEGER) AS position, j->(i - 1) AS rec
  FROM sized, range(1, n + 1) r(i) WHERE status = 200 AND n IS NOT NULL
),
fields AS (SELECT seq, position, {RECORD_FIELDS} FROM elems)
SELECT seq, position, author, title, {LINE_COUNT} AS line_count, lines FROM fields
"""

CLASSIFY_RESPONSES = f"""
WITH {CLASSIFIED}
SELECT seq, request_title, outcome FROM classified
"""

MULTI_MATCH_TITLES = f"""
WITH {DECODED},
elems AS (
  SELECT seq, request_title, n, j->(i - 1) AS rec FROM sized, range(1, n + 1) r(i)
  WHERE status = 200 AND n >= 2
)
SELECT seq, request_title, CAST(n AS INTEGER) AS matches,
       list_sort(list_distinct(list(CASE WHEN json_type(rec->'author') = 'VARCHAR' THEN rec->>'author' END)
                               FILTER (WHERE json_type(rec->'author') = 'VARCHAR'))) AS authors
FROM elems GROUP BY seq, request_title, n
"""

UNKNOWN_AUTHORS = f"""
WITH {DECODED},
{KNOWN_NAMES},
recs AS (SELECT j->0 AS rec FROM sized WHERE status = 200 AND n = 1),
a AS (SELECT rec->>'author' AS author FROM recs WHERE json_type(rec->'author') = 'VARCHAR'),
folded AS (SELECT DISTINCT lower(trim(regexp_replace(author_name, '{WS_RUN}', ' ', 'g'))) AS f FROM known)
SELECT author, count(*) AS records,
       lower(trim(regexp_replace(author, '{WS_RUN}', ' ', 'g'))) IN (SELECT f FROM folded) AS folded_match
FROM a WHERE author NOT IN (SELECT author_name FROM known)
GROUP BY author
"""

READ_AUTHOR_CATALOG = """
SELECT author_name, min(entry_seq) AS first_seq, count(*) AS listings
FROM author_catalog WHERE author_name IS NOT NULL GROUP BY author_name
"""

MERGE_AUTHORS = """
WITH names AS (
  SELECT author_name, min(entry_seq) AS first_seq FROM author_catalog
  WHERE author_name IS NOT NULL GROUP BY author_name
),
new AS (SELECT * FROM names WHERE author_name NOT IN (SELECT author_name FROM authors))
SELECT CAST((SELECT coalesce(max(author_id), 0) FROM authors) + row_number() OVER (ORDER BY first_seq) AS BIGINT) AS author_id,
       author_name
FROM new
"""

NEW_POEMS = f"""
{CLASSIFIED},
new_authors AS ({MERGE_AUTHORS}),
ids AS (
  SELECT author_name, min(author_id) AS author_id FROM authors GROUP BY author_name
  UNION ALL SELECT author_name, author_id FROM new_authors
),
added AS (
  SELECT c.seq,
         CAST((SELECT coalesce(max(poem_id), 0) FROM poems) + row_number() OVER (ORDER BY c.seq) AS BIGINT) AS poem_id,
         i.author_id, c.title AS poem_title, c.line_count, c.title AS source_title, c.author, c.lines
  FROM classified c JOIN ids i ON c.author = i.author_name
  WHERE c.outcome = 'accepted'
)"""

MERGE_POEMS = f"""
WITH {NEW_POEMS}
SELECT poem_id, author_id, poem_title, line_count, source_title FROM poems
UNION ALL
SELECT poem_id, author_id, poem_title, line_count, source_title FROM added
"""

APPEND_LINES = f"""
WITH {NEW_POEMS}
SELECT seq, CAST(i AS INTEGER) AS line_number, lines[i] AS line_content
FROM added, range(1, len(lines) + 1) r(i)
"""

INGEST_CORPUS = f"""
WITH {NEW_POEMS},
kept AS (
  SELECT seq, count(*) FILTER (
    WHERE regexp_extract(replace(lines[i], '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0) <> '') AS lines_kept
  FROM added, range(1, len(lines) + 1) r(i) GROUP BY seq
)
SELECT a.seq, a.source_title, a.author AS author_name, a.line_count,
       CAST(coalesce(k.lines_kept, 0) AS INTEGER) AS lines_kept
FROM added a LEFT JOIN kept k USING (seq)
"""

READ_TITLE_CATALOG = f"""
WITH flagged AS (
  SELECT seq, title,
         title IS NULL OR regexp_replace(title, '{WS_RUN}', '', 'g') = '' AS is_blank
  FROM title_catalog
),
firsts AS (SELECT title, min(seq) AS first_seq FROM flagged WHERE NOT is_blank GROUP BY title)
SELECT f.seq, f.title, f.is_blank,
       CASE WHEN NOT f.is_blank AND m.first_seq < f.seq THEN m.first_seq END AS repeat_of
FROM flagged f LEFT JOIN firsts m ON f.title = m.title
"""

STREAM_STATUS_COUNTS = """
SELECT make_timestamp(CAST(floor(epoch(fetched_at) / 3600) * 3600 AS BIGINT) * 1000000) AS window_start, status, count(*) AS responses
FROM responses GROUP BY 1, 2
"""

STREAM_THEME_WORDS = f"""
WITH {DECODED},
elems AS (SELECT j->(i - 1) AS rec FROM sized, range(1, n + 1) r(i) WHERE status = 200 AND n IS NOT NULL),
ls AS (SELECT unnest(CASE WHEN json_type(rec->'lines') = 'ARRAY' THEN CAST(rec->'lines' AS VARCHAR[]) END) AS line FROM elems),
kept AS (
  SELECT regexp_extract(replace(line, '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0) AS c FROM ls WHERE line IS NOT NULL
),
tok AS (SELECT unnest(string_split(lower(c), ' ')) AS word FROM kept WHERE c <> '')
SELECT word, count(*) AS frequency FROM tok
WHERE length(word) > 2 AND word NOT LIKE '%''%' AND word NOT LIKE '%,'
  AND word NOT IN (SELECT lower(word) FROM stop_words)
GROUP BY word
"""

OVERDUE_LOOKUPS = """
WITH attempts AS (SELECT DISTINCT ON (seq, fetched_at) seq, fetched_at, request_title, status FROM responses),
judged AS (
  SELECT f.seq, f.fetched_at, any_value(f.request_title) AS request_title, any_value(f.status) AS status,
         min(s.fetched_at) AS recovered_at
  FROM attempts f LEFT JOIN attempts s ON s.seq = f.seq AND s.status = 200 AND s.fetched_at > f.fetched_at
  WHERE f.status <> 200 GROUP BY f.seq, f.fetched_at
)
SELECT seq, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS failed_at, request_title, status,
       CAST(recovered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS recovered_at
FROM judged WHERE recovered_at IS NULL OR recovered_at > fetched_at + INTERVAL 1 HOUR
"""
