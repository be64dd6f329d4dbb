"""Reference SQL (DuckDB dialect) for the corpus analyses.

Each constant states in plain SQL what the matching operator in
``quire.operators.analytics`` returns, over views named after the corpus
tables.  The tests run both and compare.  DuckDB's ``regexp_extract`` and
``string_split`` behave like Spark's for these patterns; integer sums are cast
back to BIGINT.
"""

# Cleaned lines of stored poems: quotes deleted, trimmed to the outer ASCII
# letters or digits; empty and null results dropped.
KEPT_LINES = """
kept AS (
  SELECT line_id, poem_id, line_number, c AS line_content FROM (
    SELECT line_id, poem_id, line_number,
           regexp_extract(replace(line_content, '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0) AS c
    FROM poem_lines WHERE poem_id IN (SELECT poem_id FROM poems)
  ) WHERE c <> ''
)"""

# Lower-cased tokens of the kept lines, empty tokens included.
TOKENS = KEPT_LINES + """,
tok AS (SELECT poem_id, unnest(string_split(lower(line_content), ' ')) AS word FROM kept)"""

THEME_TOKENS = TOKENS + """,
theme AS (
  SELECT poem_id, word FROM tok
  WHERE length(word) > 2 AND word NOT LIKE '%''%' AND word NOT LIKE '%,'
    AND word NOT IN (SELECT lower(word) FROM stop_words)
)"""

LENGTH_CATEGORY = """CASE WHEN line_count <= 4 THEN 'Very Short (1-4 lines)'
     WHEN line_count <= 14 THEN 'Short (5-14 lines)'
     WHEN line_count <= 30 THEN 'Medium (15-30 lines)'
     WHEN line_count <= 50 THEN 'Long (31-50 lines)'
     ELSE 'Very Long (50+ lines)' END"""

TIME_WORD_LIST = """('morning','afternoon','evening','night','dawn','dusk','noon','midnight',
 'spring','summer','autumn','winter','january','february','march','april','may','june',
 'july','august','september','october','november','december')"""

LENGTH_DISTRIBUTION = f"""
SELECT length_category, poem_count,
       CAST(row_number() OVER (ORDER BY poem_count DESC, length_category) AS INTEGER) AS position
FROM (SELECT {LENGTH_CATEGORY} AS length_category, count(*) AS poem_count FROM poems GROUP BY 1)
"""

AUTHOR_PRODUCTIVITY = """
SELECT a.author_name, count(DISTINCT p.poem_id) AS poem_count, CAST(sum(p.line_count) AS BIGINT) AS total_lines
FROM poems p JOIN authors a ON p.author_id = a.author_id
GROUP BY a.author_name
"""

TOP_AUTHORS = f"""
SELECT CAST(row_number() OVER (ORDER BY poem_count DESC, author_name) AS INTEGER) AS position,
       author_name, poem_count, total_lines
FROM ({AUTHOR_PRODUCTIVITY}) ORDER BY poem_count DESC, author_name LIMIT 10
"""

TOP_AUTHOR_SHARE = f"""
SELECT CAST(coalesce(t.top_poems, 0) AS BIGINT) AS top_poems, n.total_poems,
       CASE WHEN n.total_poems = 0 THEN NULL ELSE coalesce(t.top_poems, 0) / n.total_poems END AS share
FROM (SELECT sum(poem_count) AS top_poems FROM ({TOP_AUTHORS})) t,
     (SELECT count(*) AS total_poems FROM poems) n
"""

AUTHOR_LENGTH_BUCKETS = f"""
SELECT a.author_name, {LENGTH_CATEGORY} AS length_category, count(DISTINCT p.poem_id) AS poem_count
FROM poems p JOIN authors a ON p.author_id = a.author_id
GROUP BY 1, 2
"""

LENGTH_OUTLIERS = """
SELECT poem_id, poem_title, line_count FROM poems WHERE line_count > 5000
"""

TIME_WORD_FREQUENCY = f"""
WITH {TOKENS}
SELECT word, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS position
FROM tok WHERE word IN {TIME_WORD_LIST} GROUP BY word
"""

TIME_WORD_FREQUENCY_NO_MAY = f"""
WITH {TOKENS}
SELECT word, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS position
FROM tok WHERE word IN {TIME_WORD_LIST} AND word <> 'may' GROUP BY word
"""

TIME_WORD_CATEGORIES = f"""
WITH {TOKENS}
SELECT CASE WHEN word IN ('morning','afternoon','evening','night','dawn','dusk','noon','midnight') THEN 'time_of_day'
            WHEN word IN ('spring','summer','autumn','winter') THEN 'season'
            ELSE 'month' END AS category,
       count(*) AS frequency, CAST(count(DISTINCT word) AS INTEGER) AS distinct_words
FROM tok WHERE word IN {TIME_WORD_LIST} GROUP BY 1
"""

TIME_WORDS_BY_AUTHOR = f"""
WITH {TOKENS}
SELECT a.author_name, t.word, count(*) AS frequency
FROM tok t JOIN poems p ON t.poem_id = p.poem_id JOIN authors a ON p.author_id = a.author_id
WHERE t.word IN {TIME_WORD_LIST} GROUP BY 1, 2
"""

THEME_WORD_FREQUENCY = f"""
WITH {THEME_TOKENS}
SELECT word, count(*) AS frequency FROM theme GROUP BY word
"""

TOP_THEME_WORDS = f"""
WITH {THEME_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS position, word, count(*) AS frequency
FROM theme GROUP BY word ORDER BY frequency DESC, word LIMIT 20
"""

WORD_DOCUMENT_FREQUENCY = f"""
WITH {THEME_TOKENS}
SELECT word, count(DISTINCT poem_id) AS poems, count(*) AS frequency FROM theme GROUP BY word
"""

WORD_COUNTS = f"""
WITH {TOKENS}
SELECT word, count(*) AS frequency, count(DISTINCT poem_id) AS poems FROM tok GROUP BY word
"""

WORD_DIVERSITY = f"""
WITH {TOKENS}
SELECT t.poem_id, p.line_count, count(DISTINCT t.word) AS unique_words
FROM tok t JOIN poems p ON t.poem_id = p.poem_id
WHERE p.line_count < 5000 AND length(t.word) > 2
GROUP BY t.poem_id, p.line_count
"""

VOCABULARY_PER_AUTHOR = f"""
WITH {TOKENS}
SELECT a.author_name, count(*) AS tokens, count(DISTINCT t.word) AS distinct_words,
       count(DISTINCT t.word) / count(*) AS ratio
FROM tok t JOIN poems p ON t.poem_id = p.poem_id JOIN authors a ON p.author_id = a.author_id
WHERE t.word <> '' GROUP BY a.author_name
"""

AUTHOR_WORD_PROFILE = f"""
WITH {THEME_TOKENS},
per AS (
  SELECT a.author_name, t.word, count(*) AS frequency
  FROM theme t JOIN poems p ON t.poem_id = p.poem_id JOIN authors a ON p.author_id = a.author_id
  GROUP BY 1, 2
)
SELECT author_name, position, word, frequency FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY author_name ORDER BY frequency DESC, word) AS INTEGER) AS position FROM per
) WHERE position <= 5
"""

BIGRAM_FREQUENCY = f"""
WITH {KEPT_LINES},
arr AS (SELECT string_split(lower(line_content), ' ') AS t FROM kept),
pairs AS (
  SELECT t[i] AS first_word, t[i + 1] AS second_word
  FROM arr, range(1, len(t)) r(i)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, first_word, second_word) AS INTEGER) AS position,
       first_word, second_word, count(*) AS frequency
FROM pairs WHERE first_word <> '' AND second_word <> ''
GROUP BY 2, 3 ORDER BY frequency DESC, first_word, second_word LIMIT 50
"""

TFIDF_KEYWORDS = f"""
WITH {THEME_TOKENS},
tf AS (SELECT poem_id, word, count(*) AS tf FROM theme GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(DISTINCT poem_id) AS n FROM tf),
scored AS (SELECT tf.poem_id, tf.word, tf.tf * ln(n.n / df.df) AS score FROM tf JOIN df USING (word), n)
SELECT poem_id, position, word, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY poem_id ORDER BY score DESC, word) AS INTEGER) AS position FROM scored
) WHERE position <= 5
"""

POEM_TEXT_STATS = """
WITH c AS (
  SELECT poem_id,
         regexp_extract(replace(line_content, '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0) AS c
  FROM poem_lines
),
per AS (
  SELECT poem_id, count(*) AS stored_lines,
         count(*) FILTER (WHERE c <> '') AS kept_lines,
         coalesce(sum(CASE WHEN c <> '' THEN len(list_filter(string_split(c, ' '), lambda x: x <> '')) END), 0) AS tokens
  FROM c GROUP BY poem_id
)
SELECT p.poem_id, CAST(coalesce(stored_lines, 0) AS BIGINT) AS stored_lines,
       CAST(coalesce(kept_lines, 0) AS BIGINT) AS kept_lines, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens,
       CASE WHEN coalesce(kept_lines, 0) > 0 THEN tokens / kept_lines END AS tokens_per_line
FROM poems p LEFT JOIN per USING (poem_id)
"""

CORPUS_SUMMARY = """
SELECT 'authors' AS measure, count(*) AS value FROM authors
UNION ALL SELECT 'poems', count(*) FROM poems
UNION ALL SELECT 'lines', count(*) FROM poem_lines
"""

LINE_TOKENS = """
WITH k AS (
  SELECT line_id, poem_id, string_split(c, ' ') AS t FROM (
    SELECT line_id, poem_id,
           regexp_extract(replace(line_content, '"', ''), '(?s)[a-zA-Z0-9](?:.*[a-zA-Z0-9])?', 0) AS c
    FROM poem_lines
  ) WHERE c <> ''
)
SELECT line_id, poem_id, CAST(i AS INTEGER) AS token_position, t[i] AS token, lower(t[i]) AS word
FROM k, range(1, CAST(len(t) AS BIGINT) + 1) r(i)
"""

CATALOG_COVERAGE = """
WITH listed AS (
  SELECT author_name, count(*) AS listings FROM author_catalog WHERE author_name IS NOT NULL GROUP BY 1
),
stored AS (
  SELECT a.author_name, count(*) AS stored_ids, coalesce(sum(p.n), 0) AS stored_poems
  FROM authors a LEFT JOIN (SELECT author_id, count(*) AS n FROM poems GROUP BY 1) p USING (author_id)
  GROUP BY 1
)
SELECT l.author_name, l.listings, CAST(coalesce(s.stored_ids, 0) AS BIGINT) AS stored_ids,
       CAST(coalesce(s.stored_poems, 0) AS BIGINT) AS stored_poems
FROM listed l LEFT JOIN stored s USING (author_name)
"""

LINE_LENGTH_PROFILE = f"""
WITH {KEPT_LINES},
per AS (
  SELECT poem_id, count(*) AS n, sum(len(list_filter(string_split(line_content, ' '), lambda x: x <> ''))) AS w,
         sum(length(line_content)) AS c
  FROM kept GROUP BY poem_id
)
SELECT {LENGTH_CATEGORY} AS length_category, CAST(sum(n) AS BIGINT) AS kept_lines,
       sum(w) / sum(n) AS words_per_line, sum(c) / sum(n) AS chars_per_line
FROM per JOIN poems USING (poem_id) GROUP BY 1
"""

TIME_WORD_THEMES = f"""
WITH {THEME_TOKENS},
times AS (SELECT DISTINCT poem_id, word AS time_word FROM tok WHERE word IN {TIME_WORD_LIST} AND word <> 'may'),
themes AS (SELECT DISTINCT poem_id, word FROM theme),
total AS (SELECT count(DISTINCT poem_id) AS n FROM tok WHERE word <> ''),
scored AS (
  SELECT time_word, word, count(*) AS poems,
         count(*) * ln(CAST((SELECT n FROM total) AS DOUBLE) * count(*)
           / (CAST((SELECT count(*) FROM times x WHERE x.time_word = t.time_word) AS DOUBLE)
              * (SELECT count(*) FROM themes y WHERE y.word = h.word))) AS score
  FROM times t JOIN themes h USING (poem_id) WHERE time_word <> word GROUP BY time_word, word
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY time_word ORDER BY score DESC, word) AS INTEGER) AS position FROM scored)
SELECT time_word, position, word, poems, score FROM ranked WHERE position <= 10
"""
