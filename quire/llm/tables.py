"""Reading and writing the tables of a text corpus.

Intermediate results are written as Parquet under the session's shared
checkpoint folder: that cuts the lineage, survives lost executors and lets
Spark plan the next join from the size of the stored files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.storage import write_version


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table: doc_id, quality, toxic."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back."""
    return write_version(df, f"llm-{name}")


def small_batches(spark: SparkSession) -> None:
    """From now on rows go to Python in batches of a few MB, so that long texts take no
    more of an executor's memory than short ones."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
