"""The directory of the text index splits full buckets and steers lookups."""

from __future__ import annotations

import glob
from collections import Counter

from pyspark.sql import functions as F

from quire.llm.exact import build_index, find_copies, grow_directory
from quire.llm.tables import read_documents


def test_full_buckets_are_split(spark, corpus):
    index = build_index(read_documents(spark, corpus), capacity=10)
    keys = Counter(r.bucket for r in index.entries.select("bucket", "key").distinct().collect())
    assert len(keys) > 10 and max(keys.values()) <= 10
    placed = index.entries.filter(index.directory.bucket(F.col("key")) != F.col("bucket"))
    assert placed.count() == 0


def test_the_directory_doubles_where_hashes_lie_close(spark):
    close = spark.range(64).select((F.col("id") * (1 << 52)).alias("key"))  # the six highest bits are all zero
    directory = grow_directory(close, capacity=16)
    assert directory.depth == 8 and directory.slots[:5] == (0, 1, 2, 3, 4)
    assert set(directory.slots[64:128]) == {64} and set(directory.slots[128:]) == {128}
    assert grow_directory(close.limit(0), capacity=4).slots == (0,)


def test_a_lookup_reads_only_the_files_it_needs(spark, corpus):
    docs = read_documents(spark, corpus)
    index = build_index(docs, capacity=10)
    one = docs.filter("doc_id = 7")
    bucket = one.select(index.directory.bucket(F.xxhash64("text")).alias("b")).first()["b"]
    # The files of all other buckets are damaged, so that reading any of them would fail.
    folder = index.entries.inputFiles()[0].removeprefix("file://").split("/bucket=")[0]
    for path in glob.glob(f"{folder}/bucket=*/*.parquet"):
        if f"/bucket={bucket}/" not in path:
            with open(path, "r+b") as file:
                file.write(b"damaged for the test")
                file.seek(-8, 2)
                file.write(b"damaged!")
    want = docs.join(one.select("text"), "text").agg(F.max("doc_id"), F.count("doc_id")).first()
    assert [tuple(r) for r in find_copies(one, index).collect()] == [(7, *want)]


def test_lookups_of_odd_rows(spark, odd_docs, corpus):
    index = build_index(odd_docs, capacity=2)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in find_copies(odd_docs, index).collect()}
    assert found[0] == (50, 4) and found[3] == found[4] == (4, 2) and found[None] == (None, 1)
    assert find_copies(odd_docs.limit(0), index).count() == 0
    assert find_copies(odd_docs, build_index(odd_docs.limit(0))).count() == 0
