"""Approximate analyses for corpora too large for exact distinct counts or
full sorts, and reproducible sampling.

* distinct words: HyperLogLog sketches, whose partial results merge before the
  shuffle instead of shuffling every distinct pair; per poem the compact
  ``hll_sketch_agg``, which is nearly exact for short poems;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: the frequent-items sketch of ``approx_top_k``, whose error is a
  small share of all tokens, however many words there are;
* sampling: a hash of (seed, poem_id) decides each poem, so the sample does
  not depend on partitioning or on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import length_category
from quire.functions.wordlists import DIVERSITY_MAX_LINES
from quire.operators import tokens as tk
from quire.operators.analytics import poems_with_authors


def approx_distinct_words(lines: DataFrame, poems: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-empty tokens and the exact token count."""
    w = tk.words(lines, poems, keep=()).filter(F.col("word") != "")
    return w.agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_word_diversity(
    lines: DataFrame, poems: DataFrame, max_lines: int = DIVERSITY_MAX_LINES, lg_k: int = 13
) -> DataFrame:
    """word_diversity with a HyperLogLog estimate per poem: one aggregate
    keyed by poem instead of a shuffle of every (poem, word) pair."""
    eligible = poems.filter(F.col("line_count") < max_lines).select("poem_id", "line_count")
    w = tk.words(lines, eligible, keep=("poem_id",)).filter(F.length("word") > 2)
    est = w.groupBy("poem_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("unique_words"))
    return est.join(eligible, "poem_id", "inner").select("poem_id", "line_count", "unique_words")


def line_count_quantiles(poems: DataFrame, authors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of declared length per author;
    the rank error is at most poems / ``accuracy``."""
    joined = poems_with_authors(poems, authors).where(F.col("line_count").isNotNull())
    q = joined.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("poems"),
        F.percentile_approx("line_count", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "author_name",
        "poems",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def heavy_theme_words(
    lines: DataFrame, poems: DataFrame, stop_words: DataFrame, k: int = 50, tracked: int = 10_000
) -> DataFrame:
    """Approximate top ``k`` theme words in one pass.

    Each task keeps at most ``tracked`` counters, and only those are merged."""
    w = tk.theme_words(lines, poems, stop_words, keep=())
    top = w.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("frequency")
    )


def sample_poems(poems: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """Keep each poem independently with probability ``fraction``, decided by
    a hash of (seed, poem_id) alone, so reruns return the same rows."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col("poem_id")), F.lit(scale))
    return poems.filter(u < F.lit(int(fraction * scale))).withColumn(
        "length_category", length_category("line_count")
    )
