"""Remove every byte string of a given length that occurs more than once.

A suffix array finds repeats as intervals of suffixes with a common prefix.  Most
suffixes of a corpus share no long prefix with any other, so this operator refines
intervals only where something repeats, in three steps of growing common length:

1. Windows of ``length`` bytes are grouped into runs: neighbouring windows that
   contain the same core, the 64-byte string with the smallest hash.  Equal windows
   have equal cores, so a run whose core occurs once cannot hold a repeat.
2. Runs with a repeated core are compared by all the text that their windows span.
   Where that repeats too, each of their windows does.
3. What is left are the edges of repeated passages: runs that agree in part.  Their
   windows are compared one by one, within groups of one core.

Matches are compared by 64-bit hashes of the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.bytetext import ByteTexts, byte_batches
from quire.llm.keyfilter import KeyFilter
from quire.llm.tables import stored, whole_text

CORE = 64
#: Runs of one core that are compared within one task; larger groups are spread by window.
GROUP = 4096
TASK_RUNS = 1 << 13


def window_runs(texts: ByteTexts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(index of the text, first window, window after the last, hash of the core)
    of every run in a batch; windows are named by where they start in the batch."""
    places = np.arange(len(texts.data) - length + 1)
    if len(places) <= 0:
        return (np.empty(0, dtype=np.int64),) * 3 + (np.empty(0, dtype=np.uint64),)
    at = np.arange(len(texts.data) - CORE + 1)
    cores = texts.hash(at, at + CORE)
    low = np.uint64(0xFFFFFFFF)
    least = (cores & ~low) | at.astype(np.uint64)  # of equal hashes the leftmost is the smallest
    width, wanted = 1, length - CORE + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(places)], least[wanted - width :][: len(places)]) & low
    owner = texts.text_of(places)
    inside = texts.starts[owner + 1] >= places + length
    change = np.ones(len(places), dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(change)
    end = np.append(first[1:], len(places))
    keep = inside[first]
    first, end = first[keep], end[keep]
    return owner[first], first, end, cores[least[first].astype(np.int64)]


def _repeated_cores(texts: DataFrame, length: int) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in byte_batches(batch["text"]):
                core, n = np.unique(window_runs(part, length)[3], return_counts=True)
                yield pd.DataFrame({"core": core.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(count, "core long, n long").groupBy("core").agg(F.sum("n").alias("n")).filter("n > 1")


def _candidate_runs(texts: DataFrame, length: int, repeated: KeyFilter) -> DataFrame:
    """One row for each text with runs whose core may be repeated."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch[["id", "mark"]]
            for index, part in byte_batches(batch["text"]):
                owner, first, end, core = window_runs(part, length)
                keep = repeated.may_have(core)
                owner, first, end, core = owner[keep], first[keep], end[keep], core[keep]
                span = part.hash(first, end - 1 + length).view(np.int64)
                own, begin = np.unique(owner, return_index=True)
                if not len(own):
                    continue
                cut = lambda x: np.split(x, begin[1:])
                start = part.starts[owner]
                yield ids.iloc[index + own].assign(
                    first=cut((first - start).astype(np.int32)),
                    end=cut((end - start).astype(np.int32)),
                    core=cut(core.view(np.int64)),
                    span=cut(span),
                )

    schema = "id long, mark int, first array<int>, end array<int>, core array<long>, span array<long>"
    return texts.mapInPandas(find, schema)


def _window_hashes(runs: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row of ``runs``, offset in the run) of every window of the runs' bytes."""
    texts = ByteTexts(list(runs["bytes"]))
    counts = np.diff(texts.starts) - length + 1
    row = np.repeat(np.arange(len(runs)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = texts.starts[row] + offset
    return texts.hash(start, start + length), row, offset


def _compare_windows(runs: DataFrame, length: int) -> DataFrame:
    """(id, mark, first, end) of the windows that occur in more than one of the runs
    of a core.  ``runs`` has core, size (runs of that core), copies, id, mark, first
    and bytes; only runs without copies are reported."""

    def ranges(runs: pd.DataFrame, row: np.ndarray, offset: np.ndarray) -> pd.DataFrame:
        gap = np.ones(len(row), dtype=bool)
        gap[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
        begin = np.flatnonzero(gap)
        last = np.append(begin[1:], len(row)) - 1
        found = runs[["id", "mark"]].iloc[row[begin]]
        base = runs["first"].to_numpy()[row[begin]]
        return found.assign(first=(base + offset[begin]).astype(np.int32), end=(base + offset[last] + 1).astype(np.int32))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hashes, row, offset = _window_hashes(group, length)
        _, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
        hit = (n[at] > 1) & (group["copies"].to_numpy()[row] == 1)
        return ranges(group, row[hit], offset[hit])

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, row, offset = _window_hashes(batch, length)
            first = (batch["first"].to_numpy()[row] + offset).astype(np.int32)
            yield batch[["id", "mark", "copies"]].iloc[row].assign(window=hashes.view(np.int64), first=first)

    schema = "id long, mark int, first int, end int"
    small = runs.filter(F.col("size") <= GROUP)
    tasks = small.count() // TASK_RUNS + 1
    near = small.withColumn("task", F.pmod(F.xxhash64("core"), F.lit(tasks))).groupBy("task").applyInPandas(compare, schema)
    spread = runs.filter(F.col("size") > GROUP).mapInPandas(windows, "id long, mark int, copies long, window long, first int")
    shared = spread.groupBy("window").count().filter("count > 1").select("window")
    far = spread.filter("copies = 1").join(shared, "window").select("id", "mark", "first", (F.col("first") + 1).alias("end"))
    return near.unionByName(far)


def _covered(length: int) -> Column:
    """The bytes that stay and the spans that go, from the text and its repeated windows."""

    def cut(text: pd.Series, first: pd.Series, end: pd.Series, single: pd.Series, more: pd.Series, more_end: pd.Series) -> pd.DataFrame:
        rows = []
        none = np.empty(0, dtype=np.int64)
        lists = [[none if x is None else np.asarray(x) for x in s] for s in (first, end, single, more, more_end)]
        for data, a, b, alone, c, d in zip(text, *lists):
            keep = ~np.isin(a, alone)
            starts, ends = np.concatenate([a[keep], c]).astype(np.int64), np.concatenate([b[keep], d]).astype(np.int64)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, ends + (length - 1), -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            rows.append((np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), edges[::2], edges[1::2]))
        return pd.DataFrame(rows, columns=["kept", "starts", "ends"])

    schema = "kept binary, starts array<long>, ends array<long>"
    columns = [F.col("text").cast("binary"), *map(F.col, ("first", "end", "single", "more", "more_end"))]
    return F.pandas_udf(cut, schema).asNondeterministic()(*columns)  # kept by Spark, not computed again for each field


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: id, ``n_bytes``, ``kept`` (the bytes that stay) and
    ``starts`` and ``ends`` of the removed spans.

    A byte goes when it lies in a string of ``length`` bytes that also starts
    elsewhere, in the same document or another.  Strings are judged on the input and
    never cross documents.  Null and empty texts and texts shorter than ``length``
    stay as they are.  Repeated rows count as repeats of each other.  An empty table
    gives an empty result.
    """
    if length < 2 * CORE:
        raise ValueError(f"length must be at least {2 * CORE}")
    whole = whole_text(text)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.hash(whole).alias("mark"), whole.alias("text"))
    cores = KeyFilter(_repeated_cores(texts, length), "core")
    runs = stored(_candidate_runs(texts, length, cores), "repeat-runs")

    # Classes of runs that span the same text, and the cores with a class that stands alone beside others.
    place = F.struct("id", "mark", "first", "end")
    each = runs.select("id", "mark", F.inline(F.arrays_zip("first", "end", "core", "span")))
    classes = stored(each.groupBy("core", "span").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at")), "repeat-classes")
    mixed = classes.groupBy("core").agg(F.count(F.lit(1)).alias("size"), F.min("copies").alias("least"))
    mixed = mixed.filter("size > 1 and least = 1").select("core", "size")
    partial = stored(classes.join(mixed, "core").select("core", "size", "copies", "at.*"), "repeat-partial")

    # The bytes of those runs.
    key = F.xxhash64("id", "mark")
    by_text = partial.groupBy("id", "mark").agg(F.collect_list(F.struct("core", "size", "copies", "first", "end")).alias("runs"))
    wanted = KeyFilter(partial.select(key.alias("key")).distinct(), "key")
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["mark"] == b["mark"])
    found = texts.filter(wanted.matches(key))
    data = F.col("text").cast("binary")
    cut = lambda r: F.struct(
        *[r[c].alias(c) for c in ("core", "size", "copies", "first")],
        F.substring(data, r["first"] + 1, r["end"] - r["first"] + (length - 1)).alias("bytes"),
    )
    bytes_ = found.dropDuplicates(["id", "mark"]).join(by_text, same(found, by_text)).select(
        found["id"], found["mark"], F.inline(F.transform("runs", cut))
    )
    edges = _compare_windows(stored(bytes_, "repeat-edges"), length)

    lists = lambda df, **columns: df.groupBy("id", "mark").agg(*[F.collect_list(c).alias(n) for n, c in columns.items()])
    alone = classes.filter("copies = 1").select("at.*").select("id", "mark", F.col("first").alias("single"), *[F.lit(None).cast("int").alias(c) for c in ("more", "more_end")])
    more = edges.select("id", "mark", F.lit(None).cast("int").alias("single"), F.col("first").alias("more"), F.col("end").alias("more_end"))
    changes = lists(alone.unionByName(more), single="single", more="more", more_end="more_end")
    spans = runs.select("id", "mark", "first", "end").dropDuplicates(["id", "mark"])
    spans = stored(spans.join(changes, same(spans, changes), "left").select(spans["*"], "single", "more", "more_end"), "repeat-spans")

    touched = KeyFilter(spans.select(key.alias("key")), "key")
    marked = texts.withColumn("touched", touched.matches(key))
    rest = marked.filter("not touched").select(
        F.col("id").alias(doc_id),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("text").cast("binary").alias("kept"),
        *[F.array().cast("array<long>").alias(c) for c in ("starts", "ends")],
    )
    hit = marked.filter("touched")
    joined = hit.join(spans, same(hit, spans), "left").select(hit["id"], hit["text"], "first", "end", "single", "more", "more_end")
    cleaned = joined.select("id", F.octet_length("text").cast("long").alias("n_bytes"), _covered(length).alias("cut"))
    return rest.unionByName(cleaned.select(F.col("id").alias(doc_id), "n_bytes", "cut.*"))
