"""Titles quoted in the lines of other poems.

Each word is a 64-bit hash, and so is each phrase, made from those of its words.  The
phrases of a line that are as long as some title are looked up in a bitmap of all titles
where the line is read.  Only lines with a likely title are sent on and compared with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.cleaning import title_candidates
from quire.operators.keyfilter import KeyFilter
from quire.operators.tokens import corpus_lines
from quire.sources.storage import write_version

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Lines or titles whose phrases are looked up at once.
ROWS = 1 << 14


def plain_words(text: str) -> Column:
    """The letters and digits of a text, lower-cased, as words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def word_codes(words: str = "words") -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def phrase_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function of (places, length) that hashes the phrases of so many words from there."""
    up, down = (np.full(len(codes) + 1, b, dtype=np.uint64) for b in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(codes * up[:-1])))
    return lambda at, length: (sums[at + length] - sums[at]) * down[at]


def coded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows in small parts, with the ``codes`` of all their words and each row's number of words."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            codes = part.column("codes")
            yield part, codes.flatten().to_numpy().view(np.uint64), codes.value_lengths().to_numpy().astype(np.int64)


def title_keys(titles: DataFrame) -> DataFrame:
    """(title, length, key) of (title, codes): the number of words and the hash of them all."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, lengths in coded_rows(batches):
            key = phrase_hasher(codes)(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays([part.column("title"), pa.array(lengths), pa.array(key.view(np.int64))], ["title", "length", "key"])

    return titles.select("title", "codes").mapInArrow(hashed, "title string, length long, key long")


def likely_mentions(lines: DataFrame, known: KeyFilter, title_lengths: list[int]) -> DataFrame:
    """(poem_id, line, key) of (poem_id, line, codes): each line's different phrases that may be titles."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, lengths in coded_rows(batches):
            phrase, row = phrase_hasher(codes), np.repeat(np.arange(len(lengths)), lengths)
            left = np.cumsum(lengths)[row] - np.arange(len(codes))
            at, found = np.arange(len(codes)), [np.empty((0, 2), dtype=np.uint64)]
            for length in title_lengths:
                at = at[left[at] >= length]
                if not len(at):
                    break
                keys = phrase(at, length)
                hit = known.may_have(keys)
                found.append(np.column_stack((row[at[hit]].astype(np.uint64), keys[hit])))
            rows, keys = np.unique(np.concatenate(found), axis=0).T
            held = part.select(["poem_id", "line"]).take(pa.array(rows.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array(keys.astype(np.int64))], ["poem_id", "line", "key"])

    return lines.select("poem_id", "line", "codes").mapInArrow(find, "poem_id long, line string, key long")


def title_mentions(poems: DataFrame, lines: DataFrame) -> DataFrame:
    """(title, lines, poems): how many lines hold the words of a cleaned title next to each
    other, and in how many poems.  Titles of one word are left out, and a poem's lines do
    not count for its own title."""
    worded = title_candidates(poems).select("poem_id", plain_words("candidate").alias("words")).filter(F.size("words") > 1)
    borne = write_version(worded.select("poem_id", F.array_join("words", " ").alias("title"), word_codes().alias("codes")), "borne_titles")
    titles = write_version(title_keys(borne.dropDuplicates(["title"])), "title_keys")
    lengths = sorted(r.length for r in titles.select("length").distinct().collect())

    texts = lines.filter("line_content IS NOT NULL").select("poem_id", plain_words("line_content").alias("words"))
    coded = texts.select("poem_id", F.array_join("words", " ").alias("line"), word_codes().alias("codes"))
    likely = corpus_lines(likely_mentions(coded, KeyFilter(titles, "key", places=3), lengths), poems)

    def within(text: str) -> Column:
        return F.concat(F.lit(" "), text, F.lit(" "))

    found = likely.join(titles, "key").filter(F.contains(within("line"), within("title"))).select("title", "poem_id")
    others = found.groupBy("title", "poem_id").agg(F.count(F.lit(1)).alias("lines")).join(borne, ["title", "poem_id"], "left_anti")
    return others.groupBy("title").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("poems"))
