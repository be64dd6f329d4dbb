"""Cleaning jobs over a stored corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import cleaning
from quire.sources.corpus import open_corpus
from quire.sources.storage import write_version


def clean_titles(spark: SparkSession, path: str, mode: str = "abort") -> DataFrame:
    """Write the renamed poems table as a new version; return the title
    report with the blocked rows."""
    poems = open_corpus(spark, path).poems
    report = write_version(cleaning.clean_titles(poems, mode), "title_report")
    write_version(cleaning.renamed_poems(poems, report), "poems")
    return report


def title_fixpoint(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.title_fixpoint(open_corpus(spark, path).poems)


def clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """Write the cleaned lines as a new version of poem_lines and return it."""
    return write_version(cleaning.clean_lines(open_corpus(spark, path).lines), "poem_lines")


def changed_lines(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.changed_lines(open_corpus(spark, path).lines)


def non_ascii_loss(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.non_ascii_loss(open_corpus(spark, path).lines)
