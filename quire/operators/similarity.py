"""Similarity between poems and between authors.

None of these compares every pair inside a group:

* near-duplicate poems: MinHash signatures (minimums of seeded hashes over each
  poem's distinct words) banded into LSH buckets; only poems that share a bucket
  and whose sketches allow the threshold become candidates, poems with the same
  words count as one, and every candidate's Jaccard index is then computed
  exactly with joins;
* shared-line clusters: each substantial line links its poems to the line's
  smallest poem (a star, linear in the poems), and connected components come
  from min-label propagation with pointer jumping, checkpointed each round;
* identical texts: an order-aware 128-bit signature per poem, built from line
  ranks that are computed in blocks of line numbers, so a very long poem is
  spread over many tasks;
* author similarity: cosine of word-count vectors as a sparse matrix product
  done in author blocks: the shuffle carries one row per (word, block pair),
  and each author keeps only its nearest ones of every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import tokens as tk
from quire.operators.analytics import lines_with_authors
from quire.operators.ids import assign_offsets
from quire.operators.ranking import top_k_per_group
from quire.sources.storage import storage_root, write_version


#: Author blocks to compare, and the authors in one: LARGEST_BLOCK needs 128 MB for its products.
AUTHOR_BLOCKS, SMALLEST_BLOCK, LARGEST_BLOCK = 24, 256, 4096


def poem_word_sets(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """Distinct non-empty lower-cased tokens per stored poem."""
    return tk.words_by_poem(lambda part: tk.words(part, poems).filter(F.col("word") != ""), lines).distinct()


def same_sets(sets: DataFrame, item: str) -> DataFrame:
    """(poem_id, first_id, n): the smallest poem with the same set of ``item``,
    and the set's size.  Sets compare by size and a 128-bit signature."""
    signed = sets.groupBy("poem_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(F.lit(1), item)).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit(2), item)).alias("_h2"),
    )
    firsts = signed.groupBy("n", "_h1", "_h2").agg(F.min("poem_id").alias("first_id"))
    return signed.join(firsts, ["n", "_h1", "_h2"]).select("poem_id", "first_id", "n")


def _sketches(bands: int, rows_per_band: int):
    """mapInPandas function: rows (poem_id, hash), sorted by poem, become one row per
    poem: a key for each LSH band, and two words of 64 bits that tell which hash ends
    occur an odd number of times.  A poem may span any number of batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = np.random.default_rng(1).integers(0, 1 << 63, (bands * rows_per_band, 2), dtype=np.uint64)
        one, end = np.uint64(1), np.uint64(63)

        def finish(ids: np.ndarray, odd: np.ndarray, least: np.ndarray) -> pd.DataFrame:
            keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None], len(ids), axis=0)
            for i in range(rows_per_band):
                keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + least[:, i::rows_per_band]
            odd, lists = odd.view(np.int64), pd.Series(list(keys.view(np.int64)), dtype=object)
            return pd.DataFrame({"poem_id": ids, "odd_1": odd[:, 0], "odd_2": odd[:, 1], "keys": lists})

        held = None
        for batch in batches:
            if batch.empty:
                continue
            ids, hashes = batch["poem_id"].to_numpy(), batch["hash"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            bit, second = one << (hashes & end), (hashes >> np.uint64(6)) & one
            odd = np.stack([np.bitwise_xor.reduceat(bit * part, starts) for part in (one - second, second)], axis=1)
            least = np.stack([np.minimum.reduceat((hashes ^ x) * (y | one), starts) for x, y in seeds], axis=1)
            ids = ids[starts]
            if held is not None and held[0][0] == ids[0]:
                odd[0] ^= held[1][0]
                least[0] = np.minimum(least[0], held[2][0])
            elif held is not None:
                yield finish(*held)
            if len(ids) > 1:
                yield finish(ids[:-1], odd[:-1], least[:-1])
            held = ids[-1:], odd[-1:], least[-1:]
        if held is not None:
            yield finish(*held)

    return run


def sketched_poems(lines: DataFrame, poems: DataFrame, min_words: int, bands: int, rows_per_band: int) -> DataFrame:
    """The poems of at least ``min_words`` different words, as in ``same_sets``, with their sketches."""
    words = poem_word_sets(lines, poems).repartition("poem_id")
    hashed = words.select("poem_id", F.xxhash64("word").alias("hash")).sortWithinPartitions("poem_id")
    sketches = hashed.mapInPandas(_sketches(bands, rows_per_band), "poem_id long, odd_1 long, odd_2 long, keys array<long>")
    return same_sets(words, "word").filter(F.col("n") >= min_words).join(sketches, "poem_id")


def candidate_pairs(sketched: DataFrame, threshold: float) -> DataFrame:
    """Pairs of poems that share a bucket and may have a Jaccard index of ``threshold``.

    Common words alone bring many unlike poems into one bucket.  Their sizes and the
    bits of their sketches bound the index from above, so nearly all of these pairs
    drop out in the join, before any words are compared.
    """
    buckets = sketched.select(F.explode("keys").alias("key"), F.struct("poem_id", "n", "odd_1", "odd_2").alias("p"))
    a, b = buckets.withColumnRenamed("p", "a"), buckets.withColumnRenamed("p", "b")
    total = F.col("a.n") + F.col("b.n")
    # A word that only one of two poems has changes one bit between their sketches.
    differing = F.greatest(
        F.abs(F.col("a.n") - F.col("b.n")),
        F.bit_count(F.col("a.odd_1").bitwiseXOR(F.col("b.odd_1"))) + F.bit_count(F.col("a.odd_2").bitwiseXOR(F.col("b.odd_2"))),
    )
    # The index is (total - differing) / (total + differing); the margin covers rounding.
    possible = total - differing >= (threshold - 1e-9) * (total + differing)
    met = a.join(b, "key").filter((F.col("a.poem_id") < F.col("b.poem_id")) & possible)
    return met.select(F.col("a.poem_id").alias("poem_a"), F.col("b.poem_id").alias("poem_b")).distinct()


def near_duplicate_poems(
    lines: DataFrame,
    poems: DataFrame,
    threshold: float = 0.7,
    min_words: int = 10,
    bands: int = 27,
    rows_per_band: int = 6,
) -> DataFrame:
    """Pairs of poems whose word sets have Jaccard index >= ``threshold``.

    With 27 bands of 6 rows a pair at Jaccard 0.8 becomes a candidate with
    probability 1 - (1 - 0.8^6)^27 > 0.999; the reported index is exact.

    Poems with the same words are compared once, through the smallest of them,
    and written out as pairs only at the end.
    """
    members = write_version(sketched_poems(lines, poems, min_words, bands, rows_per_band), "poem_sketches")
    firsts = members.filter(F.col("poem_id") == F.col("first_id"))
    sizes = firsts.select("poem_id", "n")
    candidates = write_version(candidate_pairs(firsts, threshold), "poem_candidates")

    met_ids = candidates.select(F.explode(F.array("poem_a", "poem_b")).alias("poem_id")).distinct()
    sets = poem_word_sets(lines, met_ids)
    words_a = sets.select(F.col("poem_id").alias("poem_a"), "word")
    words_b = sets.select(F.col("poem_id").alias("poem_b"), "word")
    inter = (
        candidates.join(words_a, "poem_a", "inner")
        .join(words_b, ["poem_b", "word"], "inner")
        .groupBy("poem_a", "poem_b")
        .agg(F.count(F.lit(1)).alias("_inter"))
    )
    sized = inter.join(sizes.select(F.col("poem_id").alias("poem_a"), F.col("n").alias("_na")), "poem_a").join(
        sizes.select(F.col("poem_id").alias("poem_b"), F.col("n").alias("_nb")), "poem_b"
    )
    jac = sized.withColumn("jaccard", F.col("_inter") / (F.col("_na") + F.col("_nb") - F.col("_inter")))
    similar = jac.filter(F.col("jaccard") >= threshold).select("poem_a", "poem_b", "jaccard")
    same = sizes.select(F.col("poem_id").alias("poem_a"), F.col("poem_id").alias("poem_b"), F.lit(1.0).alias("jaccard"))
    a = members.select(F.col("first_id").alias("poem_a"), F.col("poem_id").alias("_a"))
    b = members.select(F.col("first_id").alias("poem_b"), F.col("poem_id").alias("_b"))
    # Within a group of equal sets each pair comes up in both orders.
    expanded = similar.unionByName(same).join(a, "poem_a").join(b, "poem_b").filter(
        (F.col("poem_a") != F.col("poem_b")) | (F.col("_a") < F.col("_b"))
    )
    return expanded.select(F.least("_a", "_b").alias("poem_a"), F.greatest("_a", "_b").alias("poem_b"), "jaccard")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) where label is the smallest node of its component.

    Each round takes the smallest label among a node's neighbours, then jumps
    every label to its own label (pointer jumping), and checkpoints to the
    shared checkpoint folder so the lineage stays short.  Rounds stop when no
    label changes; labels only decrease, so the loop ends.
    """
    storage_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")).withColumnRenamed("u", "node")
    labels = labels.checkpoint()
    while True:
        prop = both.join(labels.withColumnRenamed("node", "v"), "v", "inner").groupBy("u").agg(
            F.min("label").alias("nl")
        )
        step = labels.join(prop.withColumnRenamed("u", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("pl", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels


def shared_line_clusters(lines: DataFrame, poems: DataFrame, min_chars: int = 30) -> DataFrame:
    """Poems linked, transitively, by a shared cleaned line of at least
    ``min_chars`` characters (compared lower-cased)."""
    kept = tk.kept_lines(lines, poems).select("poem_id", F.lower("line_content").alias("key"))
    kept = kept.filter(F.length("key") >= min_chars).distinct()
    roots = kept.groupBy("key").agg(F.min("poem_id").alias("root"))
    edges = kept.join(roots, "key", "inner").filter(F.col("poem_id") != F.col("root")).select(
        F.col("poem_id").alias("src"), F.col("root").alias("dst")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(sizes, "label", "inner")
    return out.select(F.col("node").alias("poem_id"), F.col("label").alias("cluster_id"), "size")


def line_ranks(kept: DataFrame, block: int = 1024) -> DataFrame:
    """Add ``rank``: the 1-based position of each line in its poem by
    (line_number, line_id), computed per block of line numbers so that no task
    sorts a whole long poem."""
    blocked = kept.withColumn("_blk", F.floor(F.col("line_number") / block))
    sizes = blocked.groupBy("poem_id", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "poem_id",
        "_blk",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("poem_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    inner = Window.partitionBy("poem_id", "_blk").orderBy("line_number", "line_id")
    ranked = blocked.withColumn("_r", F.row_number().over(inner))
    return ranked.join(offsets, ["poem_id", "_blk"], "inner").withColumn(
        "rank", (F.col("_off") + F.col("_r")).cast("bigint")
    ).drop("_blk", "_r", "_off")


def duplicate_poem_texts(lines: DataFrame, poems: DataFrame) -> DataFrame:
    """Poems whose cleaned text (kept lines in line order, case kept) equals
    another poem's; group_id is the smallest poem_id of the group."""
    kept = tk.kept_lines(lines, poems).select("poem_id", "line_id", "line_number", "line_content")
    ranked = line_ranks(kept)
    sig = ranked.groupBy("poem_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64(F.lit(1), "rank", "line_content")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "rank", "line_content")).alias("_h2"),
    )
    groups = sig.groupBy("_n", "_h1", "_h2").agg(
        F.min("poem_id").alias("group_id"), F.count(F.lit(1)).alias("_members")
    ).filter(F.col("_members") >= 2)
    return sig.join(groups, ["_n", "_h1", "_h2"], "inner").select("poem_id", "group_id")


def _nearest_in_blocks(block_size: int, k: int):
    """mapInPandas function: rows (block_a, block_b, ia, wa, ib, wb), sorted by
    block pair, each hold one word's weights in two author blocks.  A few hundred
    words at a time become two dense (words x block_size) matrices whose product
    (BLAS) is added to the pair's sums.  When the pair ends, each author keeps the
    ``k`` most similar of the other block, ties by index."""

    # Everything the tasks run is defined in here, so it travels with the
    # function to the executors.
    def dense(indices, weights) -> np.ndarray:
        """Rows of (index, weight) lists as a dense (rows x block_size) matrix."""
        lengths = np.fromiter((len(x) for x in indices), dtype=np.int64, count=len(indices))
        m = np.zeros((len(indices), block_size))
        if lengths.sum():
            rows = np.repeat(np.arange(len(indices)), lengths)
            cols = np.concatenate([np.asarray(x, dtype=np.int64) for x in indices])
            m[rows, cols] = np.concatenate([np.asarray(x, dtype=np.float64) for x in weights])
        return m

    def nearest(block: int, other: int, sums: np.ndarray) -> Iterator[pd.DataFrame]:
        for start in range(0, block_size, 256):
            part = sums[start : start + 256].copy()
            rows = np.arange(len(part))
            for _ in range(min(k, block_size)):
                best = part.argmax(axis=1)  # the first of equal ones
                values = part[rows, best]
                part[rows, best] = 0.0
                i = np.flatnonzero(values)
                yield pd.DataFrame(
                    {"a": block * block_size + start + i, "b": other * block_size + best[i], "similarity": values[i]}
                )

    def finish(pair: tuple[int, int], sums: np.ndarray) -> Iterator[pd.DataFrame]:
        if pair[0] == pair[1]:
            np.fill_diagonal(sums, 0.0)  # an author is not compared with itself
        else:
            yield from nearest(pair[1], pair[0], sums.T)
        yield from nearest(*pair, sums)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums = None, None
        for batch in batches:
            for pair, rows in batch.groupby(["block_a", "block_b"]):
                if pair != current:
                    if current is not None:
                        yield from finish(current, sums)
                    current, sums = pair, np.zeros((block_size, block_size))
                for start in range(0, len(rows), 512):
                    part = rows.iloc[start : start + 512]
                    sums += dense(list(part["ia"]), list(part["wa"])).T @ dense(list(part["ib"]), list(part["wb"]))
        if current is not None:
            yield from finish(current, sums)

    return run


def author_similarity(
    lines: DataFrame,
    poems: DataFrame,
    authors: DataFrame,
    stop_words: DataFrame,
    k: int = 3,
    block_size: int | None = None,
) -> DataFrame:
    """For each author, the ``k`` other authors whose theme-word count
    vectors have the highest cosine similarity (ties by name).

    Every block of authors meets every other, so the words are sent once for each
    block.  By default there are at most ``AUTHOR_BLOCKS``, until a block has as many
    authors as a task can hold the products of."""
    authored = lines_with_authors(lines, poems, authors)
    # The counts feed the norms, the author index, the weights and the
    # padding: checkpoint them (one row per author and word) so the tokens
    # are made once.
    storage_root(lines.sparkSession)
    per_author = tk.count_words(tk.theme_words(authored, None, stop_words, keep=("author_name",)), by=("author_name", "word"))
    counts = per_author.select("author_name", "word", F.col("frequency").cast("double").alias("c")).checkpoint()
    norms = counts.groupBy("author_name").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("_norm"))
    # Dense author indices from 0 in the order of names, without a global window.
    indexed = assign_offsets(norms.select("author_name"), "author_name", F.lit(-1).cast("bigint"), "idx").checkpoint()
    if block_size is None:
        block_size = min(max(-(-indexed.count() // AUTHOR_BLOCKS), SMALLEST_BLOCK), LARGEST_BLOCK)
    # A common word has a weight for every author of a block.
    lines.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    unit = (
        counts.join(norms, "author_name")
        .join(indexed, "author_name")
        .select("word", "idx", (F.col("c") / F.col("_norm")).alias("w"))
    )
    packed = (
        unit.withColumn("blk", F.floor(F.col("idx") / block_size))
        .groupBy("word", "blk")
        .agg(F.collect_list(F.struct((F.col("idx") % block_size).cast("int").alias("i"), "w")).alias("v"))
    )
    left = packed.select("word", F.col("blk").alias("block_a"), F.col("v.i").alias("ia"), F.col("v.w").alias("wa"))
    right = packed.select("word", F.col("blk").alias("block_b"), F.col("v.i").alias("ib"), F.col("v.w").alias("wb"))
    pairs = left.join(right, "word", "inner").filter(F.col("block_a") <= F.col("block_b"))
    # All words of a block pair go through one task, one batch after another, so only
    # the nearest authors leave it instead of a row for every two authors.
    pairs = pairs.drop("word").repartition("block_a", "block_b").sortWithinPartitions("block_a", "block_b")
    near = pairs.mapInPandas(_nearest_in_blocks(block_size, k), "a long, b long, similarity double")
    ia = indexed.select(F.col("idx").alias("a"), "author_name")
    ib = indexed.select(F.col("idx").alias("b"), F.col("author_name").alias("other_author"))
    named_pairs = near.join(ia, "a").join(ib, "b").select("author_name", "other_author", "similarity")
    # Authors sharing no word have similarity 0 and never meet in the product.
    # When fewer than k others share a word, the list is filled by name, so
    # the first 2k + 1 names by code point are enough padding for everyone.
    first = [r.author_name for r in norms.select("author_name").orderBy("author_name").limit(2 * k + 1).collect()]
    padding = norms.select(
        "author_name", F.explode(F.array(*[F.lit(n) for n in first])).alias("other_author")
    ).filter(F.col("author_name") != F.col("other_author")).withColumn("similarity", F.lit(0.0))
    named_pairs = named_pairs.unionByName(padding).groupBy("author_name", "other_author").agg(
        F.max("similarity").alias("similarity")
    )
    top = top_k_per_group(named_pairs, ["author_name"], [F.desc("similarity"), F.asc("other_author")], k)
    return top.select("author_name", "position", "other_author", F.least(F.lit(1.0), "similarity").alias("similarity"))
