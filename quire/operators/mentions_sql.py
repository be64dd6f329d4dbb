"""Reference SQL (DuckDB dialect) for quoted titles: every title against every line."""

from quire.operators.cleaning_sql import title_cleaner_sql


def worded(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}]+')"


TITLE_MENTIONS = f"""
WITH borne AS (
  SELECT DISTINCT poem_id, array_to_string(w, ' ') AS title
  FROM (SELECT poem_id, {worded(title_cleaner_sql('coalesce(source_title, poem_title)'))} AS w FROM poems) WHERE len(w) > 1
),
texts AS (
  SELECT poem_id, array_to_string({worded('line_content')}, ' ') AS line FROM poem_lines
  WHERE line_content IS NOT NULL AND poem_id IN (SELECT poem_id FROM poems)
)
SELECT title, count(*) AS lines, count(DISTINCT poem_id) AS poems
FROM (SELECT DISTINCT title FROM borne) JOIN texts ON contains(' ' || line || ' ', ' ' || title || ' ')
WHERE (poem_id, title) NOT IN (SELECT (poem_id, title) FROM borne)
GROUP BY title
"""
