"""Vectorised hashes of words and substrings of a batch of texts.

The texts of an Arrow batch are laid end to end as UTF-8 bytes.  Prefix sums of
a polynomial hash then give the hash of any substring in constant time, so
n-grams, words and windows of a whole batch are hashed with a few numpy calls.
The hash of a substring depends on its bytes alone, not on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte.
_VALUES = np.random.default_rng(42).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes in one numpy batch; longer texts are batches of their own.
BATCH_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** -i for i < length, modulo 2 ** 64."""
    up, down = (np.full(length, b, dtype=np.uint64) for b in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class ByteTexts:
    """Texts laid end to end: ``data``, and ``starts`` with the end appended."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64))).astype(np.int64)
        size = 1 << max(BATCH_BYTES, len(self.data) + 1).bit_length()
        up, self._down = _powers(size)
        self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes of one class, within
        texts, leaving out class 0.  ``classes`` gives the class of each byte value."""
        kinds = classes[self.data]
        change = np.ones(len(kinds) + 1, dtype=bool)
        change[1:-1] = kinds[1:] != kinds[:-1]
        change[self.starts] = True
        edges = np.flatnonzero(change)
        inside = kinds[edges[:-1]] != 0
        return edges[:-1][inside], edges[1:][inside]


def byte_batches(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[int, ByteTexts]]:
    """Batches of about ``BATCH_BYTES``, each with the index of its first text, in lower case if asked."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        data = (text.lower() if lower else text).encode("utf-8", "surrogatepass")
        if held and size + len(data) > BATCH_BYTES:
            yield first, ByteTexts(held)
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, ByteTexts(held)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of an Arrow batch in parts of about ``BATCH_BYTES`` bytes of text; a
    longer text makes its part longer."""
    sizes = batch.column(column).cast(pa.binary()).fill_null(b"")
    part = np.cumsum([len(text) for text in sizes.to_pylist()]) // BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


#: Words are what stands between ASCII white space.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
