"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import bpe, exact, jobs, mixing, resampling, simhash
from quire.llm.tables import read_documents, read_labels, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling towards good texts does not draw."""
    return resampling.keep_resampled(docs, read_labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mix_documents(docs, jobs.source_weights(docs), jobs.word_count(), jobs.MAX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return bpe.encode_documents(docs, jobs.default_ranks())


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
