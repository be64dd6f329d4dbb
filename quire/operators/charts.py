"""Chart datasets: the numbers each chart of the exploratory report shows.

Drawing is left to the caller; these return small, ranked DataFrames.  Shares
and weights divide by totals taken as scalar subqueries, so no window spans a
table that grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.wordlists import AMBIGUOUS_TIME_WORDS
from quire.operators import analytics as an
from quire.operators.ranking import top_k


def length_share(poems: DataFrame) -> DataFrame:
    """Each length category's share of all poems rows, in percent to one
    decimal (half away from zero)."""
    dist = an.length_distribution(poems)
    total = poems.agg(F.count(F.lit(1))).scalar()
    return dist.select(
        "length_category",
        "poem_count",
        F.round(F.col("poem_count") * 100.0 / total, 1).alias("percent"),
    )


def author_ranking(poems: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """Bar-chart data: the top authors with their positions."""
    return an.top_authors(poems, authors, k)


def time_word_share_from_counts(counts: DataFrame) -> DataFrame:
    freq = an.time_words_from_counts(counts, exclude=AMBIGUOUS_TIME_WORDS)
    total = freq.agg(F.sum("frequency")).scalar()
    return freq.select("word", "frequency", (F.col("frequency") / total).alias("share"), "position")


def time_word_share(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """Treemap data: each time word's share of all time-word occurrences,
    'may' excluded."""
    freq = an.time_word_frequency_no_may(lines, poems)
    total = freq.agg(F.sum("frequency")).scalar()
    return freq.select("word", "frequency", (F.col("frequency") / total).alias("share"), "position")


def theme_word_weights_from_counts(counts: DataFrame, stop_words: DataFrame, k: int = 50) -> DataFrame:
    theme = an.theme_words_from_counts(counts, stop_words)
    top = top_k(theme, [F.desc("frequency"), F.asc("word")], k)
    top_freq = top.agg(F.max("frequency")).scalar()
    return top.select("position", "word", "frequency", (F.col("frequency") / top_freq).alias("weight"))


def theme_word_weights(lines: DataFrame, poems: DataFrame, stop_words: DataFrame, k: int = 50) -> DataFrame:
    """Word-cloud data: the top ``k`` theme words weighted against the first."""
    top = an.top_theme_words(lines, poems, stop_words, k)
    top_freq = top.agg(F.max("frequency")).scalar()
    return top.select("position", "word", "frequency", (F.col("frequency") / top_freq).alias("weight"))


def length_diversity_correlation(points: DataFrame) -> DataFrame:
    """Size and population Pearson correlation of (line_count, unique_words);
    null for fewer than 2 points or a constant column."""
    x, y = F.col("line_count").cast("double"), F.col("unique_words").cast("double")
    stats = points.agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    )
    r = F.when(
        (F.col("points") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
        F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")),
    )
    return stats.select("points", F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)).alias("r"))


def diversity_trend(points: DataFrame) -> DataFrame:
    """Least-squares line unique_words = intercept + slope * line_count."""
    x, y = F.col("line_count").cast("double"), F.col("unique_words").cast("double")
    stats = points.agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    ok = (F.col("points") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    return stats.select(
        "points",
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )
