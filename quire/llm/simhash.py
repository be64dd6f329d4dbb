"""SimHash near-duplicates found with BK-trees.

A fingerprint has 64 bits; bit b is set when more than half of the document's
shingle hashes have it set.  Near copies differ in a few bits.

Equal fingerprints are merged first.  Fingerprints within ``radius`` bits of each
other agree in all but ``radius`` of any set of blocks, so each one is filed
under the values of every choice of agreeing blocks (a shard), and any linked pair
meets in some shard.  Each shard has a BK-tree: a node's children are keyed by
their Hamming distance to it, and a search follows only the edges whose distance
is within the radius of its own.  A shard reports one link per fingerprint and
tree node that joins separate groups, never all pairs.

Shards larger than ``TREE_SIZE`` are filed again by smaller blocks.  With a
radius of 2, 48 of the 64 bits are then equal, so a tree has at most 65,536 nodes
whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored, whole_text
from quire.operators.similarity import connected_components

TREE_SIZE = 4096
TASK_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: A-Z in lower case, words between ASCII white
    space, shingles hashed with XXH64 (seed 42).  Without words it is 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[part : part + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """(id, text_key, fp) for every row: a hash of the text, and the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(whole_text(text)).alias("text_key"), simhash(F.col(text)).alias("fp")
    )


def tree_links(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the index of a value in its group that comes first.

    Groups are the values reachable from each other by steps of at most
    ``radius`` bits.  The BK-tree is built from the top: the first value is the
    root, and the rest form one subtree for each distance to it.  All searches
    run through the tree together: a node sees the searches that reach it, and
    passes each on to the subtrees within the radius of its own distance.
    """
    group = np.arange(len(values))

    def root_of(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return int(i)

    todo = [(np.arange(len(values)), np.arange(len(values)))]
    while todo:
        nodes, searches = todo.pop()
        node, rest = nodes[0], nodes[1:]
        away = np.bitwise_count(values[searches] ^ values[node]).astype(np.int64)
        for other in searches[away <= radius]:
            a, b = root_of(int(node)), root_of(int(other))
            group[max(a, b)] = min(a, b)
        if len(rest):
            edges = np.bitwise_count(values[rest] ^ values[node]).astype(np.int64)
            for edge in np.unique(edges):
                following = searches[np.abs(away - edge) <= radius]
                if len(following):
                    todo.append((rest[edges == edge], following))
    return np.array([root_of(i) for i in range(len(values))], dtype=np.int64)


def _filed(prints: DataFrame, blocks: int, radius: int) -> DataFrame:
    """One row for each fingerprint and choice of ``blocks - radius`` blocks
    that may agree: the shard is the choice and the masked bits."""
    width = 64 // blocks
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << width) - 1) << (b * width) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards: list[Column] = [F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]
    return prints.select("fp", F.inline(F.array(*shards)))


def _search(filed: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) inside each shard.  A task takes many whole shards at a
    time, about ``TASK_ROWS`` fingerprints."""

    def search(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values(["choice", "bits", "fp"])
        values, bits, choice = (shards[c].to_numpy() for c in ("fp", "bits", "choice"))
        edges = np.flatnonzero((bits[1:] != bits[:-1]) | (choice[1:] != choice[:-1])) + 1
        first = values.copy()
        for start, end in zip([0, *edges], [*edges, len(values)]):
            first[start:end] = values[start:end][tree_links(values[start:end].view(np.uint64), radius)]
        linked = first != values
        return pd.DataFrame({"src": values[linked], "dst": first[linked]}).drop_duplicates()

    tasks = filed.count() // TASK_ROWS + 1
    dealt = filed.withColumn("task", F.pmod(F.xxhash64("choice", "bits"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(search, "src long, dst long")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``radius`` bits of
    each other, directly or through others.  ``prints`` has distinct ``fp``."""
    filed = _filed(prints, radius + 2, radius)
    sizes = filed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(filed.join(sizes, ["choice", "bits"]), "simhash-shards")
    large = shared.filter(F.col("size") > TREE_SIZE).select("fp").distinct()
    fine = _filed(large, 8, radius)
    found = _search(shared.filter(F.col("size") <= TREE_SIZE), radius)
    return found.unionByName(_search(fine, radius))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, radius: int) -> DataFrame:
    """(id, text_key, fp, component_id, component) for every row."""
    if not 0 <= radius <= 6:
        raise ValueError("radius must be from 0 to 6")
    marked = stored(fingerprints(docs, doc_id, text, shingle_words), "simhash")
    groups = stored(marked.groupBy("fp").agg(F.min("id").alias("first")), "simhash-groups")
    labels = connected_components(fingerprint_links(groups.select("fp"), radius))
    joined = groups.join(labels.select(F.col("node").alias("fp"), "label"), "fp", "left").withColumn(
        "label", F.coalesce("label", "fp")
    )
    smallest = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(joined.join(smallest, "label").select("fp", "component_id", F.col("label").alias("component")), "fp")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """One row for each document: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that it reaches by links of at most
    ``radius`` differing bits.

    Null and empty texts have fingerprint 0 and are linked like any other.  Null
    ids are passed over when the smallest is taken.  Repeated rows stay
    repeated.  An empty table gives an empty result.
    """
    return _grouped(docs, doc_id, text, shingle_words, radius).select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest
    id, and of several texts under that id any one."""
    key = F.struct(F.col("id").isNull().alias("none"), "id", "text_key")
    first = _grouped(docs, doc_id, text, shingle_words, radius).groupBy("component").agg(F.min(key).alias("first"))
    first = stored(first.select("first.*"), "simhash-first").select(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(whole_text(text)).alias("key"))
    kept = rows.join(first, rows["id"].eqNullSafe(first["_id"]) & (rows["key"] == first["_key"]), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")
