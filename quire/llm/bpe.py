"""Byte-level byte-pair encoding and decoding by a file of ranked tokens.

A text is cut into words by a split pattern.  Each distinct word is encoded once
per task: its bytes are merged pair by pair, always the pair whose result has the
lowest rank, the leftmost first.  Decoding joins the bytes of the ids.

Token ids travel as one binary value per text, four little-endian bytes each, so
a long text needs no array of objects.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.tables import whole_text

#: Cuts a text into words, numbers, signs and white space before the merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 250_000
#: Texts that a task holds with their ids at a time.
SLICE = 256


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and rank from lines of base64 and number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word.  The waiting pairs are in a heap by rank and place,
    so a word of n bytes takes n log n steps."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))  # end of the piece that starts here, 0 once merged into another
    before = list(range(-1, size - 1))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or middle >= size or ends[middle] != end:
            continue  # one of the two has changed since
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            joined = word[start : ends[end]]
            if joined in ranks:
                heapq.heappush(pairs, (ranks[joined], start, ends[end]))
        if before[start] >= 0:
            joined = word[before[start] : end]
            if joined in ranks:
                heapq.heappush(pairs, (ranks[joined], before[start], end))
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


class Encoder(dict):
    """Encoded words by word; a missing one is encoded and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("I", merge(word.encode(), self.ranks)).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids or b"")))


@lru_cache(maxsize=2)
def _encoder(digest: str, lines: object) -> Encoder:
    return Encoder(read_ranks(lines.value))


def encode_and_decode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """The documents with ``ids`` (little-endian 32-bit integers) and ``decoded``
    (the bytes that the ids stand for) added.

    Rows go through a task in small slices, so that its memory holds few texts at a
    time.  A rank file has a fixed size (about 1 MB), so it is read once and broadcast.
    """
    with open(rank_file) as file:
        lines = file.read().splitlines()
    digest, ranks = hashlib.sha256("\n".join(lines).encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(lines)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(digest, ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                ids = [encoder.encode(t) for t in part.column(text).to_pylist()]
                new = [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "ids", "decoded"])

    docs = docs.drop("ids", "decoded")
    fields = [T.StructField(name, T.BinaryType()) for name in ("ids", "decoded")]
    return docs.mapInArrow(convert, T.StructType(docs.schema.fields + fields))


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """The documents with ``ids`` and ``n_tokens`` in place of the text, and
    ``restored``: whether decoding gives the text back.

    Null and empty texts have no tokens.  Repeated rows stay; an empty table stays
    empty.  Columns that already have these names are replaced, as is ``decoded``.
    """
    return (
        encode_and_decode(docs, rank_file, text)
        .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
        .withColumn("restored", F.col("decoded") == whole_text(text).cast("binary"))
        .drop(text, "decoded")
    )
