"""Reference SQL (DuckDB dialect) for the load report and the upkeep jobs."""

from quire.operators.analytics_sql import THEME_WORD_FREQUENCY
from quire.operators.charts_sql import CORPUS_REPORT
from quire.operators.responses_sql import DECODED, MERGE_AUTHORS, NEW_POEMS


def cleaned(text: str) -> str:
    return f"""regexp_extract(replace({text}, '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0)"""


LOADED_AUTHORS = f"SELECT author_id, author_name FROM authors UNION ALL SELECT author_id, author_name FROM ({MERGE_AUTHORS})"

LOADED_POEMS = f"""
WITH {NEW_POEMS}
SELECT poem_id, author_id, poem_title, line_count, source_title, CAST(NULL AS VARCHAR[]) AS lines FROM poems
UNION ALL SELECT poem_id, author_id, poem_title, line_count, source_title, lines FROM added"""

# The stored tables are replaced by the loaded ones for the report.
LOAD_AND_REPORT = f"""
WITH loaded_authors AS MATERIALIZED ({LOADED_AUTHORS}),
loaded_poems AS MATERIALIZED ({LOADED_POEMS}),
loaded_lines AS MATERIALIZED (
  SELECT line_id, poem_id, line_number, {cleaned('line_content')} AS line_content FROM poem_lines
  WHERE {cleaned('line_content')} <> ''
  UNION ALL
  SELECT -1, poem_id, i, {cleaned('lines[i]')} FROM loaded_poems, range(1, len(lines) + 1) r(i)
  WHERE {cleaned('lines[i]')} <> ''
)
SELECT * FROM (
  WITH authors AS (SELECT * FROM loaded_authors), poems AS (SELECT * FROM loaded_poems),
  poem_lines AS (SELECT * FROM loaded_lines)
  SELECT * FROM ({CORPUS_REPORT})
  UNION ALL SELECT 'corpus_summary', 1, 'authors', count(*), NULL FROM authors
  UNION ALL SELECT 'corpus_summary', 2, 'poems', count(*), NULL FROM poems
  UNION ALL SELECT 'corpus_summary', 3, 'lines', count(*), NULL FROM poem_lines
)
"""

REPAIR_CORPUS = """
WITH names AS (SELECT author_id, min(author_id) OVER (PARTITION BY author_name) AS kept FROM authors),
owned AS (SELECT p.poem_id, p.poem_title FROM poems p WHERE p.author_id IN (SELECT author_id FROM authors)),
titles AS (SELECT poem_id, min(poem_id) OVER (PARTITION BY poem_title) AS kept FROM owned),
stayed AS (SELECT poem_id FROM titles WHERE poem_id = kept),
positions AS (
  SELECT line_id, min(line_id) OVER (PARTITION BY poem_id, line_number) AS kept
  FROM poem_lines WHERE poem_id IN (SELECT poem_id FROM stayed)
)
SELECT 'authors' AS table_name, author_id AS row_id, 'repeated_name' AS reason, kept AS kept_id FROM names WHERE author_id <> kept
UNION ALL SELECT 'poems', poem_id, 'missing_author', NULL FROM poems WHERE poem_id NOT IN (SELECT poem_id FROM owned)
UNION ALL SELECT 'poems', poem_id, 'repeated_title', kept FROM titles WHERE poem_id <> kept
UNION ALL SELECT 'poem_lines', line_id, 'missing_poem', NULL FROM poem_lines WHERE poem_id NOT IN (SELECT poem_id FROM stayed)
UNION ALL SELECT 'poem_lines', line_id, 'repeated_position', kept FROM positions WHERE line_id <> kept
"""

MERGE_ARCHIVE = f"""
WITH a AS (
  SELECT DISTINCT poem_id, lower({cleaned('line_content')}) AS line FROM archive_lines
  WHERE {cleaned('line_content')} <> '' AND poem_id IN (SELECT poem_id FROM archive_poems)
),
s AS (
  SELECT DISTINCT poem_id, lower({cleaned('line_content')}) AS line FROM poem_lines
  WHERE {cleaned('line_content')} <> '' AND poem_id IN (SELECT poem_id FROM poems)
),
texts AS (SELECT poem_id, count(*) AS n, list_sort(list(line)) AS text FROM a GROUP BY poem_id),
shared AS (SELECT a.poem_id, s.poem_id AS match_id, count(*) AS k FROM a JOIN s USING (line) GROUP BY ALL),
best AS (
  SELECT poem_id, match_id, k FROM shared JOIN texts USING (poem_id) WHERE 2 * k >= n
  QUALIFY row_number() OVER (PARTITION BY poem_id ORDER BY k DESC, match_id) = 1
),
staged AS (
  SELECT p.poem_id, p.poem_title, coalesce(t.n, 0) AS text_lines, b.match_id, b.k AS shared_lines,
         CASE WHEN t.n IS NULL THEN 'empty' WHEN b.k IS NOT NULL THEN 'held'
              WHEN min(p.poem_id) OVER (PARTITION BY t.text) < p.poem_id THEN 'repeat' END AS early
  FROM archive_poems p LEFT JOIN texts t USING (poem_id) LEFT JOIN best b USING (poem_id)
),
titles AS (SELECT poem_title AS t FROM poems UNION SELECT source_title FROM poems WHERE source_title IS NOT NULL)
SELECT poem_id, text_lines,
       coalesce(early, CASE WHEN poem_title IN (SELECT t FROM titles)
                              OR min(poem_id) OVER (PARTITION BY early IS NULL, poem_title) < poem_id
                            THEN 'title_taken' ELSE 'new' END) AS outcome,
       match_id, shared_lines
FROM staged
"""

REFRESH_POEMS = f"""
WITH {DECODED.replace('FROM responses', 'FROM recheck_responses')},
recs AS (SELECT seq, j->0 AS rec FROM sized WHERE status = 200 AND n = 1),
records AS (
  SELECT seq, rec->>'title' AS title, rec->>'author' AS author, CAST(rec->'lines' AS VARCHAR[]) AS lines FROM recs
  WHERE json_type(rec->'title') = 'VARCHAR' AND json_type(rec->'author') = 'VARCHAR' AND json_type(rec->'lines') = 'ARRAY'
    AND len(list_filter(CAST(rec->'lines' AS JSON[]), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
),
pairs AS (
  SELECT r.seq, p.poem_id, r.lines,
         count(*) OVER (PARTITION BY r.seq) AS poems_fit, count(*) OVER (PARTITION BY p.poem_id) AS records_fit
  FROM records r JOIN poems p ON coalesce(p.source_title, p.poem_title) = r.title
  JOIN authors a ON a.author_id = p.author_id AND a.author_name = r.author
),
matched AS (SELECT * FROM pairs WHERE poems_fit = 1 AND records_fit = 1),
new AS (SELECT poem_id, CAST(i AS INTEGER) AS line_number, nullif({cleaned('lines[i]')}, '') AS c FROM matched, range(1, len(lines) + 1) r(i)),
old AS (
  SELECT poem_id, line_number, nullif({cleaned('line_content')}, '') AS c FROM poem_lines
  WHERE poem_id IN (SELECT poem_id FROM matched)
  QUALIFY row_number() OVER (PARTITION BY poem_id, line_number ORDER BY line_id) = 1
)
SELECT poem_id, line_number,
       CASE WHEN old.c IS NULL THEN 'added' WHEN new.c IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.c AS old_content, new.c AS new_content
FROM old FULL JOIN new USING (poem_id, line_number) WHERE old.c IS DISTINCT FROM new.c
"""


def over(prefix: str, query: str) -> str:
    """A query with the stored tables replaced by those of a later step."""
    shown = ", ".join(f"{t} AS (SELECT * FROM {prefix}_{t})" for t in ("authors", "poems", "poem_lines"))
    query = query.strip()
    return f"SELECT * FROM (WITH {shown}{query.replace('WITH ', ', ', 1) if query.startswith('WITH ') else query})"


# Titles stay as they are, and the lines are cleaned when the lookups are loaded.
UPDATED = f"""
removed AS MATERIALIZED ({REPAIR_CORPUS}),
repaired_authors AS MATERIALIZED (
  SELECT * FROM authors WHERE author_id NOT IN (SELECT row_id FROM removed WHERE table_name = 'authors')
),
repaired_poems AS MATERIALIZED (
  SELECT poem_id, coalesce(r.kept_id, author_id) AS author_id, poem_title, line_count, source_title
  FROM poems LEFT JOIN removed r ON r.table_name = 'authors' AND r.row_id = author_id
  WHERE poem_id NOT IN (SELECT row_id FROM removed WHERE table_name = 'poems')
),
repaired_poem_lines AS MATERIALIZED (
  SELECT * FROM poem_lines WHERE line_id NOT IN (SELECT row_id FROM removed WHERE table_name = 'poem_lines')
),
loaded AS MATERIALIZED ({over('repaired', f"WITH {NEW_POEMS} SELECT * FROM added")}),
loaded_authors AS MATERIALIZED (SELECT * FROM repaired_authors UNION ALL {over('repaired', MERGE_AUTHORS)}),
loaded_poems AS MATERIALIZED (
  SELECT * FROM repaired_poems UNION ALL SELECT poem_id, author_id, poem_title, line_count, source_title FROM loaded
),
loaded_poem_lines AS MATERIALIZED (
  SELECT line_id, poem_id, line_number, {cleaned('line_content')} AS line_content FROM repaired_poem_lines
  WHERE {cleaned('line_content')} <> ''
  UNION ALL
  SELECT -1, poem_id, i, {cleaned('lines[i]')} FROM loaded, range(1, len(lines) + 1) r(i) WHERE {cleaned('lines[i]')} <> ''
),
changes AS MATERIALIZED ({over('loaded', REFRESH_POEMS)}),
updated_authors AS (SELECT * FROM loaded_authors),
updated_poems AS (SELECT * FROM loaded_poems),
updated_poem_lines AS MATERIALIZED (
  SELECT line_id, poem_id, line_number, line_content FROM loaded_poem_lines ANTI JOIN changes USING (poem_id, line_number)
  UNION ALL SELECT -2, poem_id, line_number, new_content FROM changes WHERE new_content IS NOT NULL
)"""

UPDATE_CORPUS = f"""
WITH {UPDATED},
texts AS (
  SELECT poem_id, count(*) AS kept_lines, sum(len(list_filter(string_split(line_content, ' '), lambda x: x <> ''))) AS tokens
  FROM updated_poem_lines GROUP BY poem_id
),
refreshed AS (SELECT poem_id, count(*) AS changed_lines FROM changes GROUP BY poem_id)
SELECT poem_title, author_name,
       CASE WHEN poem_id IN (SELECT poem_id FROM loaded) THEN 'loaded' ELSE 'stored' END AS origin,
       coalesce(changed_lines, 0) AS changed_lines, coalesce(kept_lines, 0) AS kept_lines,
       CAST(coalesce(tokens, 0) AS BIGINT) AS tokens
FROM updated_poems JOIN updated_authors USING (author_id) LEFT JOIN texts USING (poem_id) LEFT JOIN refreshed USING (poem_id)
"""

UPDATE_WORD_COUNTS = f"""
WITH {UPDATED},
old AS ({THEME_WORD_FREQUENCY}),
new AS ({over('updated', THEME_WORD_FREQUENCY)})
SELECT word, coalesce(old.frequency, 0) AS old_frequency, coalesce(new.frequency, 0) AS new_frequency
FROM old FULL JOIN new USING (word) WHERE old.frequency IS DISTINCT FROM new.frequency
"""
