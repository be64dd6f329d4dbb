"""Report jobs: the exploratory report as one table, the chart datasets, the
cleaning audit and free SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import has_ascii_alnum
from quire.operators import analytics as an
from quire.operators import charts
from quire.operators import cleaning
from quire.operators import responses as rs
from quire.sources.corpus import Corpus, open_corpus
from quire.operators.ranking import top_k
from quire.sources.storage import new_version_path, storage_root


def _section(df: DataFrame, name: str, label: str, value: str, extra: str | None = None) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.col("position").cast("int").alias("position"),
        F.col(label).alias("label"),
        F.col(value).cast("bigint").alias("value"),
        (F.col(extra) if extra else F.lit(None)).cast("bigint").alias("extra"),
    )


def report(c: Corpus) -> DataFrame:
    """Length distribution, top 10 authors, time words and top 20 theme words
    as rows of (section, position, label, value, extra)."""
    # Both word sections filter one checkpointed table of corpus word counts.
    storage_root(c.spark)
    counts = an.corpus_word_counts(c.lines, c.poems).checkpoint()
    theme = an.theme_words_from_counts(counts, c.stop_words)
    top_theme = top_k(theme, [F.desc("frequency"), F.asc("word")], 20)
    parts = [
        _section(an.length_distribution(c.poems), "length_distribution", "length_category", "poem_count"),
        _section(an.top_authors(c.poems, c.authors), "top_authors", "author_name", "poem_count", "total_lines"),
        _section(an.time_words_from_counts(counts), "time_words", "word", "frequency"),
        _section(top_theme, "theme_words", "word", "frequency"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_sizes(c: Corpus) -> DataFrame:
    """Rows of authors, poems and lines as a report section; orphans and
    repeats count."""
    sizes = None
    for position, (label, table) in enumerate([("authors", c.authors), ("poems", c.poems), ("lines", c.lines)], start=1):
        row = table.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(position).alias("position"), F.lit(label).alias("label"), "n"
        )
        sizes = row if sizes is None else sizes.unionByName(row)
    return _section(sizes, "corpus_summary", "label", "n")


def corpus_report(spark: SparkSession, path: str) -> DataFrame:
    return report(open_corpus(spark, path))


def length_share(spark: SparkSession, path: str) -> DataFrame:
    return charts.length_share(open_corpus(spark, path).poems)


def time_word_share(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return charts.time_word_share(c.lines, c.poems)


def theme_word_weights(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return charts.theme_word_weights(c.lines, c.poems, c.stop_words)


def length_diversity_correlation(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return charts.length_diversity_correlation(an.word_diversity(c.lines, c.poems))


def diversity_trend(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return charts.diversity_trend(an.word_diversity(c.lines, c.poems))


def chart_datasets(c: Corpus) -> dict[str, DataFrame]:
    """Every chart dataset of the report, by name.  The word datasets share
    one checkpointed word-count table and the correlation reads the
    checkpointed diversity points, so the lines are tokenized twice in all."""
    storage_root(c.spark)
    counts = an.corpus_word_counts(c.lines, c.poems).checkpoint()
    points = an.word_diversity(c.lines, c.poems).checkpoint()
    return {
        "length_share": charts.length_share(c.poems),
        "author_ranking": charts.author_ranking(c.poems, c.authors),
        "time_word_share": charts.time_word_share_from_counts(counts),
        "theme_word_weights": charts.theme_word_weights_from_counts(counts, c.stop_words),
        "diversity_points": points,
        "length_diversity_correlation": charts.length_diversity_correlation(points),
    }


def export_chart_data(spark: SparkSession, path: str) -> DataFrame:
    """Write every chart dataset as Parquet under one new export folder and
    return (dataset, rows, path) read back from the written files.

    The diversity points grow with the corpus, so they are written by the
    executors and never collected.
    """
    c = open_corpus(spark, path)
    base = new_version_path(spark, "chart_data")
    summary = None
    for name, df in chart_datasets(c).items():
        target = f"{base}/{name}"
        df.write.parquet(target)
        part = (
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), "rows", F.lit(target).alias("path"))
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def audit(c: Corpus) -> DataFrame:
    """What the load and the cleaning remove, as (measure, value) rows."""
    outcomes = (
        rs.classify_responses(c.responses, c.author_catalog, c.authors, c.poems)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.concat(F.lit("outcome:"), "outcome").alias("measure"), "value")
    )
    stored = c.poems.agg(F.count(F.lit(1)).alias("value")).select(F.lit("poems_stored").alias("measure"), "value")
    emptied = c.lines.agg(
        F.count_if(F.col("line_content").isNull() | ~has_ascii_alnum("line_content")).alias("value")
    ).select(F.lit("lines_emptied").alias("measure"), "value")
    cand = cleaning.title_candidates(c.poems)
    changed = cand.agg(F.count_if(F.col("candidate") != F.col("poem_title")).alias("value")).select(
        F.lit("titles_changed").alias("measure"), "value"
    )
    return outcomes.unionByName(stored).unionByName(emptied).unionByName(changed)


def cleaning_audit(spark: SparkSession, path: str) -> DataFrame:
    return audit(open_corpus(spark, path))


# Default query of run_sql: poems and declared lines per author, largest first.
AUTHOR_OVERVIEW_SQL = """
WITH per_poem AS (SELECT poem_id, count(*) AS stored_lines FROM poem_lines GROUP BY poem_id)
SELECT a.author_name, count(*) AS poems, sum(p.line_count) AS declared_lines,
       coalesce(sum(pp.stored_lines), 0) AS stored_lines
FROM poems p
JOIN authors a ON p.author_id = a.author_id
LEFT JOIN per_poem pp ON pp.poem_id = p.poem_id
GROUP BY a.author_name
"""


def run_sql(spark: SparkSession, path: str, query: str = AUTHOR_OVERVIEW_SQL, args: dict | None = None) -> DataFrame:
    """Run SQL over the stored tables, registered as views ``authors``,
    ``poems`` and ``poem_lines``.  Named parameters (``:name``) come from
    ``args`` instead of being pasted into the text."""
    c = open_corpus(spark, path)
    c.authors.createOrReplaceTempView("authors")
    c.poems.createOrReplaceTempView("poems")
    c.lines.createOrReplaceTempView("poem_lines")
    return spark.sql(query, args=args) if args else spark.sql(query)
