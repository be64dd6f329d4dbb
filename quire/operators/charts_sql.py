"""Reference SQL (DuckDB dialect) for the chart datasets, the report and the
cleaning audit."""

from quire.operators import analytics_sql as an
from quire.operators.cleaning_sql import title_cleaner_sql
from quire.operators.responses_sql import CLASSIFIED

LENGTH_SHARE = f"""
SELECT length_category, poem_count, round(100.0 * poem_count / (SELECT count(*) FROM poems), 1) AS percent
FROM ({an.LENGTH_DISTRIBUTION})
"""

TIME_WORD_SHARE = f"""
SELECT word, frequency, frequency / sum(frequency) OVER () AS share, position
FROM ({an.TIME_WORD_FREQUENCY_NO_MAY})
"""

THEME_WORD_WEIGHTS = f"""
WITH {an.THEME_TOKENS},
top AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS position, word, count(*) AS frequency
  FROM theme GROUP BY word ORDER BY frequency DESC, word LIMIT 50
)
SELECT position, word, frequency, frequency / max(frequency) OVER () AS weight FROM top
"""

LENGTH_DIVERSITY_CORRELATION = f"""
SELECT count(*) AS points,
       CASE WHEN count(*) >= 2 AND stddev_pop(line_count) > 0 AND stddev_pop(unique_words) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(line_count, unique_words)
                 / (stddev_pop(line_count) * stddev_pop(unique_words)))) END AS r
FROM ({an.WORD_DIVERSITY})
"""

DIVERSITY_TREND = f"""
SELECT count(*) AS points,
       CASE WHEN count(*) >= 2 AND var_pop(line_count) > 0 THEN covar_pop(line_count, unique_words) / var_pop(line_count) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(line_count) > 0
            THEN avg(unique_words) - covar_pop(line_count, unique_words) / var_pop(line_count) * avg(line_count) END AS intercept
FROM ({an.WORD_DIVERSITY})
"""

CORPUS_REPORT = f"""
SELECT 'length_distribution' AS section, position, length_category AS label, poem_count AS value, CAST(NULL AS BIGINT) AS extra
FROM ({an.LENGTH_DISTRIBUTION})
UNION ALL SELECT 'top_authors', position, author_name, poem_count, total_lines FROM ({an.TOP_AUTHORS})
UNION ALL SELECT 'time_words', position, word, frequency, NULL FROM ({an.TIME_WORD_FREQUENCY})
UNION ALL SELECT 'theme_words', position, word, frequency, NULL FROM ({an.TOP_THEME_WORDS})
"""

CLEANING_AUDIT = f"""
WITH {CLASSIFIED}
SELECT 'outcome:' || outcome AS measure, count(*) AS value FROM classified GROUP BY outcome
UNION ALL SELECT 'poems_stored', count(*) FROM poems
UNION ALL SELECT 'lines_emptied', count(*) FROM poem_lines
  WHERE line_content IS NULL OR NOT regexp_matches(replace(line_content, '"', ''), '[a-zA-Z0-9]')
UNION ALL SELECT 'titles_changed', count(*) FROM poems
  WHERE {title_cleaner_sql('coalesce(source_title, poem_title)')} <> poem_title
"""
