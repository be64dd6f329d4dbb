"""Exact duplicates through an extendible hash index on shared files.

The index maps the 64-bit hash of a text to the entries of the texts that have
it.  A directory of 2 ** depth slots, one for each value of the hash's highest
bits, names the bucket of every hash.  Where a bucket holds more keys than its
capacity it is split in two by the next bit, and the directory doubles until that
bit has slots of its own.  Copies count as one key, so a text that makes up a
third of the corpus does not overfill anything.

Every bucket has its own folder of files.  A lookup asks the directory for the
buckets of its texts and reads no other files, so a small delivery can be held
against the index of a large corpus (``find_copies``).

Equal texts are found by grouping by the text itself, which compares it byte by
byte; texts that share a hash become separate entries in the same chain.  Copies
are merged before the shuffle.

Only DataFrame functions are used; texts are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import whole_text
from quire.sources.storage import new_version_path

#: Keys that a bucket holds before it is split.
CAPACITY = 1 << 16


@dataclass(frozen=True)
class Directory:
    """The bucket of each slot.  A bucket is numbered by its first slot."""

    depth: int
    slots: tuple[int, ...]

    def bucket(self, key: Column) -> Column:
        """The bucket of a hash."""
        return F.get(F.from_json(F.lit(str(list(self.slots))), "array<int>"), slot_of(key, self.depth))


@dataclass(frozen=True)
class TextIndex:
    """``entries`` has a row for each different text: bucket, key, text_sha256,
    keep_id and group_size."""

    directory: Directory
    entries: DataFrame


def slot_of(key: Column, depth: int) -> Column:
    """The directory slot of a hash: its highest bits."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def split_buckets(keys_per_slot: dict[int, int], capacity: int, depth: int) -> Directory:
    """The directory after every bucket with more than ``capacity`` keys was split,
    down to single slots."""
    slots, todo = [0] * (1 << depth), [(0, 1 << depth, sorted(keys_per_slot.items()))]
    while todo:
        first, width, held = todo.pop()
        if width == 1 or sum(n for _, n in held) <= capacity:
            slots[first : first + width] = [first] * width
            continue
        half = first + width // 2
        todo.append((first, width // 2, [x for x in held if x[0] < half]))
        todo.append((half, width // 2, [x for x in held if x[0] >= half]))
    return Directory(depth, tuple(slots))


def grow_directory(keys: DataFrame, capacity: int) -> Directory:
    """Double the directory until no bucket of the distinct ``key`` is overfull.

    Hashes lie evenly, so about four slots for each ``capacity`` keys are enough and
    the first count nearly always settles it.  Only counts of slots reach the driver.
    """
    depth = max(0, (4 * keys.count() // capacity).bit_length())
    while True:
        counts = keys.groupBy(slot_of(F.col("key"), depth).alias("slot")).count().collect()
        if all(r["count"] <= capacity for r in counts):
            return split_buckets({r["slot"]: r["count"] for r in counts}, capacity, depth)
        depth += 1


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> TextIndex:
    """Write the index of a table of texts to the shared folder.

    Of equal texts the largest id is the ``keep_id``."""
    spark, path = docs.sparkSession, new_version_path(docs.sparkSession, "llm-text-index")
    keyed = docs.select(F.col(doc_id).alias("_id"), whole_text(text).alias("_text"))
    chains = (
        keyed.groupBy(F.xxhash64("_text").alias("key"), "_text")
        .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    chains.write.parquet(f"{path}/chains")
    chains = spark.read.schema(chains.schema).parquet(f"{path}/chains")
    directory = grow_directory(chains.select("key").distinct(), capacity)
    # Tasks own ranges of keys, so each writes the files of few buckets.
    owned = chains.withColumn("bucket", directory.bucket(F.col("key"))).repartitionByRange("key").sortWithinPartitions("bucket", "key")
    owned.write.partitionBy("bucket").parquet(f"{path}/buckets")
    return TextIndex(directory, spark.read.schema(owned.schema).parquet(f"{path}/buckets"))


def find_copies(docs: DataFrame, index: TextIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each document whose text is in the index, with the entry's ``keep_id``
    and ``group_size``.  Only the files of the buckets that its texts fall into are read."""
    probes = docs.select(doc_id, *_probe(text)).withColumn("bucket", index.directory.bucket(F.col("key")))
    asked = [r["bucket"] for r in probes.select("bucket").distinct().collect()]  # at most one for each slot
    found = probes.join(index.entries.filter(F.col("bucket").isin(asked)), ["bucket", "key", "text_sha256"])
    return found.select(doc_id, "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``keep_id`` (the row of its group that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals an empty one.  Nothing else is normalised.  A group whose
    ids are all null keeps null.  Rows that repeat an id are counted one by one
    and all marked as kept when they carry the kept id.  An empty table gives an
    empty result.
    """
    probes = docs.select(doc_id, *_probe(text))
    found = probes.join(build_index(docs, doc_id, text).entries, ["key", "text_sha256"])
    return found.select(
        doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _probe(text: str) -> list[Column]:
    return [F.xxhash64(whole_text(text)).alias("key"), F.sha2(whole_text(text), 256).alias("text_sha256")]


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row for each different text, with all their columns.

    The row with the largest id stays; of rows that repeat that id, any one.
    """
    index = build_index(docs, doc_id, text).entries.select("key", "text_sha256", "keep_id")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), *_probe(text))
    # The id is part of the join key, so a text with very many copies is spread over all tasks.
    same = (rows["key"] == index["key"]) & (rows["text_sha256"] == index["text_sha256"]) & rows["id"].eqNullSafe(index["keep_id"])
    kept = rows.join(index, same, "left_semi")
    return kept.dropDuplicates(["key", "text_sha256", "id"]).select("row.*")
