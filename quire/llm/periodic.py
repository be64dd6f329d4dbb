"""Runs: stretches of a text in which a sequence of words repeats at once.

A run of period q is a longest stretch in which words q apart are equal.  Its root
can be turned so that it is a Lyndon word, smaller than all its other turns, by one
of two opposite orders of the words.  So the longest Lyndon words that start at each
place are all the roots there can be, and extending each to both sides, as long as
words one root apart agree, gives every run.

How far two places agree is the depth of the lowest common ancestor of their leaves
in a suffix tree.  One tree of the text and one of its reversal are built by
Ukkonen's method, and an Euler tour with a sparse table of minima answers each
question in constant time.

A run holds the same few words twice in a row, so trees are built only for the parts
of a text whose words stand in sequences that occur again in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quire.llm.bytetext import text_slices

#: Words in one pair of trees; a longer part of a text has trees of its own.
TREE_WORDS = 1 << 16
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


class SuffixTree:
    """The suffix tree of a sequence of symbols from 0 on, whose last one occurs once."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols.tolist()
        self.size, self.width = len(self.symbols), int(symbols.max()) + 1
        self._build()
        self._tour()

    def _build(self) -> None:
        """Ukkonen's method: read the symbols one by one, and at each add the suffixes
        that the tree does not hold yet."""
        text, width, size = self.symbols, self.width, self.size
        begin, end, link, suffix, child = [0], [0], [0], [-1], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            inner = 0  # the last inner node made, which still needs its suffix link
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(i)
                    end.append(size)
                    link.append(0)
                    suffix.append(i - waiting + 1)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    span = end[below] - begin[below]
                    if length >= span:  # walk down
                        node = below
                        edge += span
                        length -= span
                        continue
                    middle = begin[below] + length
                    if text[middle] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(begin)
                    child[key] = split
                    begin += (begin[below], i)
                    end += (middle, size)
                    link += (0, 0)
                    suffix += (-1, i - waiting + 1)
                    begin[below] = middle
                    child[split * width + text[middle]] = below
                    child[split * width + symbol] = split + 1
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._nodes = begin, end, suffix, child

    def _tour(self) -> None:
        """Walk around the tree.  ``rank`` is the place of each suffix among the leaves;
        the table holds the least depth on the way from leaf to leaf, over 1, 2, 4 ... steps."""
        begin, end, suffix, child = self._nodes
        nodes = np.fromiter(child.values(), dtype=np.int64, count=len(child))
        keys = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
        order = np.argsort(keys)
        parents = keys[order] // self.width
        bounds = np.searchsorted(parents, np.arange(len(begin) + 1)).tolist()
        first = np.ones(len(begin), dtype=bool)
        first[nodes[order[1:]]] = parents[1:] != parents[:-1]
        above = np.zeros(len(begin), dtype=np.int64)
        above[nodes[order]] = parents
        children, first, above = nodes[order].tolist(), first.tolist(), above.tolist()

        depth, leaves, between, least = [0] * len(begin), [], [], 0
        stack = children[bounds[0] : bounds[1]][::-1]
        while stack:
            node = stack.pop()
            if not first[node]:
                least = depth[above[node]]
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                between.append(least)
            else:
                depth[node] = depth[above[node]] + end[node] - begin[node]
                stack += children[bounds[node] : bounds[node + 1]][::-1]
        del self._nodes

        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[leaves] = np.arange(self.size)
        self._table = [np.array(between, dtype=np.int32)]
        step = 1
        while 2 * step <= self.size:
            last = self._table[-1]
            self._table.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from place a on equal those from place b on (a and b differ)."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        least = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            least[at] = np.minimum(self._table[k][low[at] + 1], self._table[k][high[at] + 1 - (1 << k)])
        return least


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value, or the end."""
    found, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks.tolist()):
        while open_ and open_[-1][0] > rank:
            found[open_.pop()[1]] = i
        open_.append((rank, i))
    return np.array(found, dtype=np.int64)


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least two periods.

    The sequence starts and ends with a mark.  Marks occur once each and are smaller
    than all other symbols, so no run crosses one.
    """
    size = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for ranks in (ahead.rank, -ahead.rank):  # the two orders of the words
        start = np.arange(1, size - 1)
        root = next_smaller(ranks)[1:-1] - start
        inside = start + root < size
        start, root = start[inside], root[inside]
        right = ahead.agree(start, start + root)
        left = back.agree(size - start, size - start - root)
        twice = left + right >= root
        found.append(np.stack((start - left, left + right + root, root))[:, twice])
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, length, period


def repeated_parts(words: np.ndarray, text: np.ndarray, together: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts whose words all stand in some sequence of
    ``together`` words that occurs twice in the same text."""
    count = max(len(words) - together + 1, 0)
    key = text[:count].astype(np.uint64)
    for i in range(together):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count].astype(np.uint64)
    order = np.argsort(key)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    twice = np.zeros(count, dtype=bool)
    twice[order[same]] = twice[order[same + 1]] = True
    at = np.flatnonzero(twice)
    at = at[text[at] == text[at + together - 1]]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + together, -1)
    inside = np.cumsum(change)[:-1] > 0
    joined = np.zeros(len(words) + 1, dtype=bool)  # to the word before
    joined[1:-1] = inside[1:] & inside[:-1] & (text[1:] == text[:-1])
    return np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1


def find_runs(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``least`` words or more in texts laid end to end, by start and period.

    ``words`` are numbers that stand for words and ``text`` says to which text each
    belongs.  A run of n >= ``least`` words and period q has n - q >= ``least`` / 2
    words that come again q later, so it lies in one repeated part.
    """
    starts, ends = repeated_parts(words, text, max(1, (least + 1) // 2))
    found = [np.empty((3, 0), dtype=np.int64)]
    group = np.cumsum(ends - starts) // TREE_WORDS
    for number in np.unique(group):
        parts = [(a, b) for a, b in zip(starts[group == number].tolist(), ends[group == number].tolist())]
        marks = len(parts) + 1
        pieces, places = [np.zeros(1, dtype=np.int64)], [np.full(1, -1)]
        for mark, (a, b) in enumerate(parts, 1):
            pieces += [words[a:b] + marks, np.array([mark])]
            places += [np.arange(a, b), np.array([-1])]
        symbols = np.unique(np.concatenate(pieces), return_inverse=True)[1]
        start, length, period = runs_of(symbols)
        found.append(np.stack((np.concatenate(places)[start], length, period)))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    order = order[length[order] >= least]
    return start[order], length[order], period[order]


class Numbers(dict):
    """A number for each word, given at its first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def collapse_repeats(docs: DataFrame, least: int = 12, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``runs`` (start, length and period in words, by
    start and period) and ``collapsed`` added: the text in which each run of at least
    ``least`` words keeps its first period only, with one space between words.

    Words are what stands between ASCII white space.  Null, empty and blank texts have no
    runs and collapse to an empty text.  Repeated rows stay, an empty table stays empty,
    and columns that already have these names are replaced.  A task needs about 1 KB of
    memory for each word of the longest repeated part of a text.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                words = [(t or b"").split() for t in part.column(text).cast(pa.binary()).to_pylist()]
                sizes = np.array([len(w) for w in words], dtype=np.int64)
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                number = Numbers()
                ids = np.fromiter((number[w] for ws in words for w in ws), dtype=np.int64, count=offsets[-1])
                owner = np.repeat(np.arange(len(words)), sizes)
                start, length, period = find_runs(ids, owner, least)

                change = np.zeros(len(ids) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                holder = owner[start] if len(start) else start
                for i in np.unique(holder).tolist():
                    words[i] = [w for w, stay in zip(words[i], stays[offsets[i] : offsets[i + 1]].tolist()) if stay]

                cuts = np.searchsorted(holder, np.arange(len(words) + 1)).astype(np.int32)
                fields = [pa.array(a, pa.int64()) for a in (start - offsets[holder], length, period)]
                new = {
                    "n_words": pa.array(sizes),
                    "runs": pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    "collapsed": pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string()),
                }
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], [*part.schema.names, *new])

    docs = docs.drop("n_words", "runs", "collapsed")
    added = [("n_words", T.LongType()), ("runs", RUNS), ("collapsed", T.StringType())]
    return docs.mapInArrow(convert, T.StructType(docs.schema.fields + [T.StructField(*field) for field in added]))
