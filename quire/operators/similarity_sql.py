"""Reference SQL (DuckDB dialect) for the exact similarity operators.

Near-duplicate detection is approximate by design (LSH candidates), so it is
checked against a brute-force computation in the tests instead.
"""

from quire.operators import analytics_sql as an

DUPLICATE_POEM_TEXTS = f"""
WITH {an.KEPT_LINES},
t AS (SELECT poem_id, list(line_content ORDER BY line_number, line_id) AS txt FROM kept GROUP BY poem_id),
g AS (SELECT txt, min(poem_id) AS group_id FROM t GROUP BY txt HAVING count(*) > 1)
SELECT t.poem_id, g.group_id FROM t JOIN g ON t.txt = g.txt
"""

AUTHOR_SIMILARITY = f"""
WITH {an.THEME_TOKENS},
per AS (
  SELECT a.author_name, t.word, count(*) AS c
  FROM theme t JOIN poems p ON t.poem_id = p.poem_id JOIN authors a ON p.author_id = a.author_id
  GROUP BY 1, 2
),
norm AS (SELECT author_name, sqrt(sum(c * c)) AS n FROM per GROUP BY 1),
dots AS (
  SELECT x.author_name AS a, y.author_name AS b, sum(x.c * y.c) AS d
  FROM per x JOIN per y ON x.word = y.word AND x.author_name <> y.author_name GROUP BY 1, 2
),
pairs AS (SELECT x.author_name AS a, y.author_name AS b FROM norm x JOIN norm y ON x.author_name <> y.author_name),
sim AS (
  SELECT pairs.a, pairs.b, coalesce(dots.d, 0) / (nx.n * ny.n) AS s
  FROM pairs LEFT JOIN dots ON dots.a = pairs.a AND dots.b = pairs.b
  JOIN norm nx ON nx.author_name = pairs.a JOIN norm ny ON ny.author_name = pairs.b
)
SELECT a AS author_name, position, b AS other_author, least(1.0, s) AS similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY a ORDER BY s DESC, b) AS INTEGER) AS position FROM sim
) WHERE position <= 3
"""
