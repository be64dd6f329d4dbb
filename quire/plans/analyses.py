"""Jobs over a stored corpus folder: each takes (spark, path) and returns the
analysis as a lazy DataFrame.  Jobs that the analyses share (the token table
and the word counts) also write their result as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import analytics as an
from quire.operators import tokens as tk
from quire.sources.corpus import open_corpus
from quire.sources.storage import write_version


def length_distribution(spark: SparkSession, path: str) -> DataFrame:
    return an.length_distribution(open_corpus(spark, path).poems)


def author_productivity(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.author_productivity(c.poems, c.authors)


def top_authors(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.top_authors(c.poems, c.authors)


def top_author_share(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.top_author_share(c.poems, c.authors)


def author_length_buckets(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.author_length_buckets(c.poems, c.authors)


def length_outliers(spark: SparkSession, path: str) -> DataFrame:
    return an.length_outliers(open_corpus(spark, path).poems)


def time_word_frequency(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.time_word_frequency(c.lines, c.poems)


def time_word_frequency_no_may(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.time_word_frequency_no_may(c.lines, c.poems)


def time_word_categories(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.time_word_categories(c.lines, c.poems)


def time_words_by_author(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.time_words_by_author(c.lines, c.poems, c.authors)


def theme_word_frequency(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.theme_word_frequency(c.lines, c.poems, c.stop_words)


def top_theme_words(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.top_theme_words(c.lines, c.poems, c.stop_words)


def word_document_frequency(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.word_document_frequency(c.lines, c.poems, c.stop_words)


def word_diversity(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.word_diversity(c.lines, c.poems)


def vocabulary_per_author(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.vocabulary_per_author(c.lines, c.poems, c.authors)


def author_word_profile(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.author_word_profile(c.lines, c.poems, c.authors, c.stop_words)


def bigram_frequency(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.bigram_frequency(c.lines, c.poems)


def tfidf_keywords(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.tfidf_keywords(c.lines, c.poems, c.stop_words)


def poem_text_stats(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.poem_text_stats(c.lines, c.poems)


def corpus_summary(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.corpus_summary(c.authors, c.poems, c.lines)


def line_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Write the token table of every cleaned line for reuse and return it."""
    c = open_corpus(spark, path)
    return write_version(tk.line_tokens(c.lines), "line_tokens")


def word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Write the corpus word counts for reuse and return them."""
    c = open_corpus(spark, path)
    return write_version(an.word_counts(c.lines, c.poems), "word_counts")


def catalog_coverage(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.catalog_coverage(c.author_catalog, c.authors, c.poems)


def line_length_profile(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.line_length_profile(c.lines, c.poems)


def time_word_themes(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return an.time_word_themes(c.lines, c.poems, c.stop_words)
