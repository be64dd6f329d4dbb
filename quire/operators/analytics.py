"""The corpus analyses: length buckets, author rankings, time and theme words,
and vocabulary diversity.

Each function takes the stored tables as DataFrames and returns a lazy
DataFrame.  Parameters default to the values the reports use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_line, length_category
from quire.functions.wordlists import (
    AMBIGUOUS_TIME_WORDS,
    DIVERSITY_MAX_LINES,
    TIME_WORD_CATEGORIES,
    TIME_WORDS,
)
from quire.operators import tokens as tk
from quire.operators.merge import catalog_names
from quire.operators.ranking import rank_small, top_k, top_k_per_group
from quire.operators.repair import owned_lines
from quire.sources.storage import storage_root


def poems_with_authors(poems: DataFrame, authors: DataFrame) -> DataFrame:
    """Inner join on author_id: poems with no stored author and authors with
    no poem drop out."""
    return poems.join(authors.select("author_id", "author_name"), "author_id", "inner")


def lines_with_authors(lines: DataFrame, poems: DataFrame, authors: DataFrame) -> DataFrame:
    """The lines of poems with a stored author, with ``author_name``, so that words
    can be counted by author at once."""
    return lines.join(poems_with_authors(poems.select("poem_id", "author_id"), authors).drop("author_id"), "poem_id")


def length_distribution(poems: DataFrame) -> DataFrame:
    """Poems per length category, ranked by count (ties by category)."""
    counts = poems.groupBy(length_category("line_count").alias("length_category")).agg(
        F.count(F.lit(1)).alias("poem_count")
    )
    return rank_small(counts, [F.desc("poem_count"), F.asc("length_category")]).select(
        "length_category", "poem_count", "position"
    )


def author_productivity(poems: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct poems and the sum of declared lines per exact author name."""
    joined = poems_with_authors(poems, authors)
    return joined.groupBy("author_name").agg(
        F.countDistinct("poem_id").alias("poem_count"),
        F.sum("line_count").cast("bigint").alias("total_lines"),
    )


def top_authors(poems: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most poems; total_lines does not affect ranking."""
    ranked = top_k(author_productivity(poems, authors), [F.desc("poem_count"), F.asc("author_name")], k)
    return ranked.select("position", "author_name", "poem_count", "total_lines")


def top_author_share(poems: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """Share of all poems rows written by the top ``k`` authors."""
    top = top_authors(poems, authors, k).agg(
        F.coalesce(F.sum("poem_count"), F.lit(0)).cast("bigint").alias("top_poems")
    )
    total = poems.agg(F.count(F.lit(1))).scalar()
    return top.select(
        "top_poems",
        total.alias("total_poems"),
        F.try_divide(F.col("top_poems").cast("double"), total).alias("share"),
    )


def author_length_buckets(poems: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct poems per exact author name and length category."""
    joined = poems_with_authors(poems, authors)
    return joined.groupBy("author_name", length_category("line_count").alias("length_category")).agg(
        F.countDistinct("poem_id").alias("poem_count")
    )


def length_outliers(poems: DataFrame, limit: int = DIVERSITY_MAX_LINES) -> DataFrame:
    """Poems declaring more than ``limit`` lines (exactly ``limit`` is not one)."""
    return poems.filter(F.col("line_count") > limit).select("poem_id", "poem_title", "line_count")


def corpus_word_counts(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """(word, frequency) over every lower-cased token of stored poems.

    Time-word and theme-word rules look at the word alone, so counting first
    and filtering the counts gives the same result; jobs that need several of
    these analyses compute this table once and filter it.
    """
    return tk.count_words(tk.words(owned_lines(lines, poems), keep=()))


def time_words_from_counts(counts: DataFrame, vocabulary: Sequence[str] = TIME_WORDS, exclude: Sequence[str] = ()) -> DataFrame:
    vocab = [w for w in vocabulary if w not in set(exclude)]
    hits = counts.filter(F.col("word").isin(vocab))
    return rank_small(hits, [F.desc("frequency"), F.asc("word")]).select("word", "frequency", "position")


def theme_words_from_counts(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    return tk.drop_stop_words(counts.filter(tk.is_theme_word("word")), stop_words)


def time_word_frequency(
    lines: DataFrame,
    poems: DataFrame,
    vocabulary: Sequence[str] = TIME_WORDS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of each time word as a whole lower-cased token, ranked."""
    vocab = [w for w in vocabulary if w not in set(exclude)]
    hits = tk.words(lines, poems, keep=()).filter(F.col("word").isin(vocab))
    return time_words_from_counts(tk.count_words(hits), vocab)


def time_word_frequency_no_may(lines: DataFrame, poems: DataFrame) -> DataFrame:
    return time_word_frequency(lines, poems, exclude=AMBIGUOUS_TIME_WORDS)


def time_word_categories(lines: DataFrame, poems: DataFrame, categories: dict[str, Sequence[str]] = TIME_WORD_CATEGORIES) -> DataFrame:
    """Time-word occurrences per category and how many of its words occur."""
    category = None
    for name, members in categories.items():
        cond = F.col("word").isin(list(members))
        category = F.when(cond, name) if category is None else category.when(cond, name)
    vocab = [w for members in categories.values() for w in members]
    hits = tk.words(lines, poems, keep=()).filter(F.col("word").isin(vocab))
    per_word = tk.count_words(hits)
    return per_word.groupBy(category.alias("category")).agg(
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.count(F.lit(1)).cast("int").alias("distinct_words"),
    )


def time_words_by_author(lines: DataFrame, poems: DataFrame, authors: DataFrame, vocabulary: Sequence[str] = TIME_WORDS) -> DataFrame:
    """Time-word occurrences per exact author name."""
    words = tk.words(lines_with_authors(lines, poems, authors), keep=("author_name",))
    return tk.count_words(words.filter(F.col("word").isin(list(vocabulary))), by=("author_name", "word"))


def theme_word_frequency(lines: DataFrame, poems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of every theme word ('love.' and 'love' are different)."""
    return tk.count_words(tk.theme_words(lines, poems, stop_words, keep=()))


def top_theme_words(lines: DataFrame, poems: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(theme_word_frequency(lines, poems, stop_words), [F.desc("frequency"), F.asc("word")], k)
    return ranked.select("position", "word", "frequency")


def word_document_frequency(lines: DataFrame, poems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per theme word: poems using it and total occurrences."""
    words = tk.words_by_poem(lambda part: tk.theme_words(part, poems, stop_words), lines)
    per_poem = tk.count_words(words, by=("word", "poem_id"))
    return per_poem.groupBy("word").agg(
        F.count(F.lit(1)).alias("poems"),
        F.sum("frequency").cast("bigint").alias("frequency"),
    )


def word_counts(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """Every lower-cased token with occurrences and distinct poems (the empty
    token included)."""
    words = tk.words_by_poem(lambda part: tk.words(part, poems), lines)
    per_poem = tk.count_words(words, by=("word", "poem_id"))
    return per_poem.groupBy("word").agg(
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.count(F.lit(1)).alias("poems"),
    )


def word_diversity(lines: DataFrame, poems: DataFrame, max_lines: int = DIVERSITY_MAX_LINES) -> DataFrame:
    """Distinct lower-cased tokens over 2 characters per poem under
    ``max_lines`` declared lines; stop words count, poems with none are absent.

    The distinct count plans as two aggregations: first on (poem, word), which
    spreads a long poem over many tasks, then a count per poem.  Only these counts
    meet the poems, so no join has to sort the lines.
    """
    eligible = poems.filter(F.col("line_count") < max_lines).select("poem_id", "line_count")
    w = tk.words_by_poem(lambda part: tk.words(part).filter(F.length("word") > 2), lines)
    distinct = w.groupBy("poem_id").agg(F.countDistinct("word").alias("unique_words"))
    return distinct.join(eligible, "poem_id", "inner").select("poem_id", "line_count", "unique_words")


def vocabulary_per_author(lines: DataFrame, poems: DataFrame, authors: DataFrame) -> DataFrame:
    """Tokens, distinct tokens and type-token ratio per exact author name."""
    words = tk.words(lines_with_authors(lines, poems, authors), keep=("author_name",)).filter(F.col("word") != "")
    per_author_word = tk.count_words(words, by=("author_name", "word"))
    out = per_author_word.groupBy("author_name").agg(
        F.sum("frequency").cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    return out.withColumn("ratio", F.col("distinct_words") / F.col("tokens"))


def author_word_profile(lines: DataFrame, poems: DataFrame, authors: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """Each author's ``k`` most frequent theme words."""
    authored = lines_with_authors(lines, poems, authors)
    per_author = tk.count_words(tk.theme_words(authored, None, stop_words, keep=("author_name",)), by=("author_name", "word"))
    top = top_k_per_group(per_author, ["author_name"], [F.desc("frequency"), F.asc("word")], k)
    return top.select("author_name", "position", "word", "frequency")


def bigram_frequency(lines: DataFrame, poems: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent pairs of adjacent non-empty tokens of one line."""
    kl = tk.kept_lines(lines, poems)
    toks = kl.select(tk.split_tokens(F.lower("line_content")).alias("t"))
    pairs = toks.select(
        F.explode(
            F.arrays_zip(
                F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first_word"),
                F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second_word"),
            )
        ).alias("p")
    ).select("p.first_word", "p.second_word")
    pairs = pairs.filter((F.col("first_word") != "") & (F.col("second_word") != ""))
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("frequency"))
    ranked = top_k(counts, [F.desc("frequency"), F.asc("first_word"), F.asc("second_word")], k)
    return ranked.select("position", "first_word", "second_word", "frequency")


def tfidf_keywords(lines: DataFrame, poems: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` theme words of each poem with the highest tf * ln(N / df)."""
    # tf feeds df, N and the scores: checkpoint it so the tokens are made once.
    storage_root(lines.sparkSession)
    words = tk.words_by_poem(lambda part: tk.theme_words(part, poems, stop_words), lines)
    tf = tk.count_words(words, by=("poem_id", "word")).checkpoint()
    df_ = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # N as a scalar subquery: computed once, then read by every task.
    n = tf.select("poem_id").distinct().agg(F.count(F.lit(1))).scalar()
    scored = tf.join(df_, "word", "inner").withColumn("score", F.col("frequency") * F.ln(n / F.col("df")))
    top = top_k_per_group(scored, ["poem_id"], [F.desc("score"), F.asc("word")], k)
    return top.select("poem_id", "position", "word", "score")


def poem_text_stats(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """Per poem: stored lines, lines kept by cleaning, non-empty tokens and
    tokens per kept line."""
    per_line = lines.select(
        "poem_id",
        clean_line("line_content").alias("c"),
    ).select(
        "poem_id",
        F.when(F.col("c") != "", 1).otherwise(0).alias("kept"),
        F.when(
            F.col("c") != "",
            F.size(F.array_compact(F.array_remove(tk.split_tokens("c"), ""))),
        ).otherwise(0).alias("tokens"),
    )
    per_poem = per_line.groupBy("poem_id").agg(
        F.count(F.lit(1)).alias("stored_lines"),
        F.sum("kept").cast("bigint").alias("kept_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
    )
    out = poems.select("poem_id").join(per_poem, "poem_id", "left")
    out = out.select(
        "poem_id",
        F.coalesce("stored_lines", F.lit(0)).cast("bigint").alias("stored_lines"),
        F.coalesce("kept_lines", F.lit(0)).cast("bigint").alias("kept_lines"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
    )
    return out.withColumn(
        "tokens_per_line",
        F.when(F.col("kept_lines") > 0, F.col("tokens") / F.col("kept_lines")),
    )


def corpus_summary(authors: DataFrame, poems: DataFrame, lines: DataFrame) -> DataFrame:
    """Row counts of the three stored tables."""

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("measure"), "value")

    return count(authors, "authors").unionByName(count(poems, "poems")).unionByName(count(lines, "lines"))


def catalog_coverage(author_catalog: DataFrame, authors: DataFrame, poems: DataFrame) -> DataFrame:
    """Per distinct listed author name: listings, stored author ids with that
    exact name, and their stored poems (0 when none), to show which listed
    authors the corpus holds."""
    listed = catalog_names(author_catalog).select("author_name", "listings")
    per_author = authors.select("author_id", "author_name").join(
        poems.groupBy("author_id").agg(F.count(F.lit(1)).alias("_poems")), "author_id", "left"
    )
    stored = per_author.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("stored_ids"), F.coalesce(F.sum("_poems"), F.lit(0)).cast("bigint").alias("stored_poems")
    )
    out = listed.join(stored, "author_name", "left")
    return out.select(
        "author_name",
        "listings",
        F.coalesce("stored_ids", F.lit(0)).cast("bigint").alias("stored_ids"),
        F.coalesce("stored_poems", F.lit(0)).cast("bigint").alias("stored_poems"),
    )


def line_length_profile(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """Per length category of the poem: kept lines, and the average words
    (non-empty tokens) and characters per kept line."""
    kl = tk.kept_lines(lines, poems).select(
        "poem_id",
        F.size(F.array_remove(tk.split_tokens("line_content"), "")).alias("_words"),
        F.length("line_content").alias("_chars"),
    )
    per_poem = kl.groupBy("poem_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_words").alias("_w"), F.sum("_chars").alias("_c")
    )
    cats = poems.select("poem_id", length_category("line_count").alias("length_category"))
    per_cat = per_poem.join(cats, "poem_id", "inner").groupBy("length_category").agg(
        F.sum("_lines").cast("bigint").alias("kept_lines"),
        F.sum("_w").cast("bigint").alias("_w"),
        F.sum("_c").cast("bigint").alias("_c"),
    )
    return per_cat.select(
        "length_category",
        "kept_lines",
        (F.col("_w") / F.col("kept_lines")).alias("words_per_line"),
        (F.col("_c") / F.col("kept_lines")).alias("chars_per_line"),
    )


def time_word_themes(
    lines: DataFrame,
    poems: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    vocabulary: Sequence[str] = TIME_WORDS,
    exclude: Sequence[str] = AMBIGUOUS_TIME_WORDS,
) -> DataFrame:
    """For each time word the ``k`` theme words most tied to it, by
    ``poems * ln(N * poems / (n(time word) * n(theme word)))``, where the counts
    are of poems that hold the words and N is the number of poems with text.

    A poem holds each time word once at most, so pairing its theme words with
    them adds a bounded number of rows per theme word.
    """
    vocab = [w for w in vocabulary if w not in set(exclude)]
    storage_root(lines.sparkSession)
    words = tk.words(lines, poems).filter(tk.is_theme_word("word") | F.col("word").isin(vocab))
    present = words.distinct().checkpoint()
    total = tk.kept_lines(lines, poems).agg(F.countDistinct("poem_id")).scalar()

    times = present.filter(F.col("word").isin(vocab)).withColumnRenamed("word", "time_word")
    themes = tk.drop_stop_words(present.filter(tk.is_theme_word("word")), stop_words)
    n_time = times.groupBy("time_word").agg(F.count(F.lit(1)).alias("_n_time"))
    n_theme = themes.groupBy("word").agg(F.count(F.lit(1)).alias("_n_theme"))
    together = (
        times.join(themes, "poem_id")
        .filter(F.col("time_word") != F.col("word"))
        .groupBy("time_word", "word")
        .agg(F.count(F.lit(1)).alias("poems"))
    )
    expected = F.col("_n_time").cast("double") * F.col("_n_theme")
    scored = together.join(n_time, "time_word").join(n_theme, "word").withColumn(
        "score", F.col("poems") * F.log(total.cast("double") * F.col("poems") / expected)
    )
    top = top_k_per_group(scored, ["time_word"], [F.desc("score"), F.asc("word")], k)
    return top.select("time_word", "position", "word", "poems", "score")
