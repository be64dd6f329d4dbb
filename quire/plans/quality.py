"""Integrity-report jobs over a stored corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import misspelt, quality
from quire.sources.corpus import open_corpus


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return quality.check_unique(c.authors, c.poems, c.lines)


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return quality.check_foreign_keys(c.authors, c.poems, c.lines)


def line_count_mismatch(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return quality.line_count_mismatch(c.poems, c.lines)


def duplicate_line_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_line_rows(open_corpus(spark, path).lines)


def author_name_variants(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return quality.author_name_variants(c.author_catalog, c.authors)


def stored_titles_not_listed(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return quality.stored_titles_not_listed(c.poems, c.title_catalog)


def titles_to_fetch(spark: SparkSession, path: str) -> DataFrame:
    """The resume point of the lookup job after a stopped or partial run."""
    c = open_corpus(spark, path)
    return quality.titles_to_fetch(c.title_catalog, c.responses, c.poems)


def misspelt_author_names(spark: SparkSession, path: str) -> DataFrame:
    """Names that are probably a stored author's, written with one slip."""
    c = open_corpus(spark, path)
    return misspelt.misspelt_author_names(c.author_catalog, c.table("archive_poems"), c.authors)
