"""Reference SQL (DuckDB dialect) for the cleaning operators.

``title_cleaner_sql`` spells the eight title steps as one DuckDB expression.
RE2 runs in linear time, so the plain ``[^...]+\\z`` pattern needs no guard.
"""

from quire.operators.responses_sql import WS_RUN

LINE_CLEANER = """regexp_extract(replace({x}, '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0)"""


def title_cleaner_sql(x: str) -> str:
    """The title cleaner applied to the SQL expression ``x``."""
    s = f"trim(regexp_replace({x}, '{WS_RUN}', ' ', 'g'))"
    s = f"replace({s}, '\"', '')"
    s = f"regexp_replace({s}, '^\\p{{Nd}}+\\. *', '')"
    s = f"trim({s}, '''')"
    group = f"regexp_extract({s}, '(\\([^()]*\\)) *\\z', 1)"
    rest = f"(CASE WHEN {group} <> '' THEN trim(regexp_replace({s}, '\\([^()]*\\) *\\z', '')) ELSE {s} END)"
    rest = f"regexp_replace({rest}, ' *- *\\z', '')"
    rest = f"regexp_replace({rest}, '[^a-zA-Z0-9 “‘”’]+\\z', '')"
    return f"(CASE WHEN {group} <> '' THEN {rest} || ' ' || {group} ELSE {rest} END)"


CLEAN_TITLES = f"""
WITH cand AS (
  SELECT poem_id, poem_title, {title_cleaner_sql('coalesce(source_title, poem_title)')} AS candidate FROM poems
),
held AS (SELECT poem_id, poem_title AS v FROM cand UNION SELECT poem_id, candidate FROM cand),
holders AS (SELECT v, count(DISTINCT poem_id) AS h FROM held GROUP BY v),
flag AS (
  SELECT c.*, c.candidate <> c.poem_title AND h.h >= 2 AS blocked
  FROM cand c JOIN holders h ON c.candidate = h.v
),
anyb AS (SELECT coalesce(bool_or(blocked), false) AS b FROM flag)
SELECT poem_id, poem_title AS old_title,
       CASE WHEN candidate <> poem_title AND NOT blocked AND NOT (SELECT b FROM anyb) THEN candidate
            ELSE poem_title END AS new_title,
       CASE WHEN blocked THEN 'blocked'
            WHEN candidate <> poem_title AND NOT (SELECT b FROM anyb) THEN 'renamed'
            ELSE 'unchanged' END AS status
FROM flag
"""

TITLE_FIXPOINT = f"""
WITH RECURSIVE it(poem_id, t, rounds, done, k) AS (
  SELECT poem_id, coalesce(source_title, poem_title), 0, false, 0 FROM poems
  UNION ALL
  SELECT poem_id, CASE WHEN c1 = t THEN t ELSE c1 END, rounds + CASE WHEN c1 = t THEN 0 ELSE 1 END, c1 = t, k + 1
  FROM (SELECT *, {title_cleaner_sql('t')} AS c1 FROM it WHERE NOT done AND k < 20)
)
SELECT poem_id, t AS title, CAST(rounds AS INTEGER) AS rounds, done AS converged
FROM (SELECT *, row_number() OVER (PARTITION BY poem_id ORDER BY k DESC) AS rn FROM it) WHERE rn = 1
"""

CLEAN_LINES = f"""
SELECT line_id, poem_id, line_number, c AS line_content FROM (
  SELECT *, {LINE_CLEANER.format(x='line_content')} AS c FROM poem_lines
) WHERE c <> ''
"""

CHANGED_LINES = f"""
SELECT line_id, line_content AS old_content, c AS new_content FROM (
  SELECT *, {LINE_CLEANER.format(x='line_content')} AS c FROM poem_lines WHERE line_content IS NOT NULL
) WHERE c <> line_content
"""

NON_ASCII_LOSS = f"""
SELECT line_id, poem_id, line_content, c AS cleaned FROM (
  SELECT *, {LINE_CLEANER.format(x='line_content')} AS c FROM poem_lines
  WHERE regexp_matches(regexp_replace(line_content, '[a-zA-Z]', '', 'g'), '\\p{{L}}')
) WHERE c <> line_content
"""
