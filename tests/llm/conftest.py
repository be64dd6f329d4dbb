"""A folder of made-up texts with odd rows, and the shared Spark session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark


@pytest.fixture(scope="session")
def corpus() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows for the tests: null and empty texts, a null id, repeated rows,
    ties, one very long text, and columns named like those the operators add."""
    long = " ".join(f"word{i * 7919 % 5000}" for i in range(30_000))
    texts = ["a b c d e f", "a b c d e f", "A B C d e f", None, "", "  \t\n", long, long + " end", "é 日本 x", "-" * 3000, "one"]
    rows = [(i, t, "en", None if i % 4 == 3 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", "en", "s1", 5), (50, "a b c d e f", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit(1) for c in ("key", "size", "target", "score", "fp", "id", "label", "bucket", "row", "weight")})


@pytest.fixture(scope="session")
def odd_folder(odd_docs, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("odd"))
    odd_docs.write.parquet(f"{root}/documents.parquet")
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 2).alias("toxic"))
    labels.write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="session")
def empty_folder(odd_folder, spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd_folder}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    return root
