"""Reference SQL (DuckDB dialect) for the integrity reports."""

from quire.operators.responses_sql import WS_RUN

CHECK_UNIQUE = """
SELECT 'authors' AS table_name, 'author_id' AS column_name, CAST(author_id AS VARCHAR) AS value, count(*) AS occurrences
FROM authors WHERE author_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'authors', 'author_name', author_name, count(*) FROM authors
WHERE author_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'poems', 'poem_id', CAST(poem_id AS VARCHAR), count(*) FROM poems
WHERE poem_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'poems', 'poem_title', poem_title, count(*) FROM poems
WHERE poem_title IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'poem_lines', 'line_id', CAST(line_id AS VARCHAR), count(*) FROM poem_lines
WHERE line_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'poems' AS table_name, poem_id AS row_id, author_id AS missing_id FROM poems
WHERE author_id IS NULL OR author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
UNION ALL
SELECT 'poem_lines', line_id, poem_id FROM poem_lines
WHERE poem_id IS NULL OR poem_id NOT IN (SELECT poem_id FROM poems WHERE poem_id IS NOT NULL)
"""

LINE_COUNT_MISMATCH = """
WITH per AS (SELECT poem_id, count(*) AS n, count(DISTINCT line_number) AS d FROM poem_lines GROUP BY poem_id)
SELECT p.poem_id, p.line_count, coalesce(per.n, 0) AS stored_lines, coalesce(per.d, 0) AS distinct_numbers
FROM poems p LEFT JOIN per USING (poem_id)
WHERE p.line_count IS NULL OR p.line_count <> coalesce(per.n, 0)
"""

DUPLICATE_LINE_ROWS = """
SELECT poem_id, line_number, count(*) AS copies,
       count(DISTINCT line_content) + max(CASE WHEN line_content IS NULL THEN 1 ELSE 0 END) = 1 AS identical
FROM poem_lines GROUP BY poem_id, line_number HAVING count(*) > 1
"""

AUTHOR_NAME_VARIANTS = f"""
WITH names AS (
  SELECT author_name FROM authors UNION SELECT author_name FROM author_catalog WHERE author_name IS NOT NULL
)
SELECT lower(trim(regexp_replace(author_name, '{WS_RUN}', ' ', 'g'))) AS folded_name,
       CAST(count(*) AS INTEGER) AS spelling_count, list_sort(list(author_name)) AS spellings
FROM names GROUP BY 1 HAVING count(*) >= 2
"""

STORED_TITLES_NOT_LISTED = """
SELECT poem_id, coalesce(source_title, poem_title) AS stored_title FROM poems
WHERE coalesce(source_title, poem_title) NOT IN (SELECT title FROM title_catalog WHERE title IS NOT NULL)
"""

TITLES_TO_FETCH = f"""
SELECT seq, title FROM title_catalog
WHERE title IS NOT NULL AND regexp_replace(title, '{WS_RUN}', '', 'g') <> ''
  AND title NOT IN (SELECT poem_title FROM poems)
  AND title NOT IN (SELECT source_title FROM poems WHERE source_title IS NOT NULL)
  AND seq NOT IN (SELECT seq FROM responses WHERE status = 200)
"""
