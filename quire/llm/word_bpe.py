"""Byte-pair encoding with word ends, in numpy rounds over many words at once.

A text is normalised and cut into words.  The bytes of all new words of a slice of
texts lie in one flat array of symbols.  Every round finds the pair of lowest rank
in each word, by binary search over the sorted keys of all pairs, and merges its
places; words without a pair left are done.  Encoded words are remembered, so a
common word is merged once in a task.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quire.llm.bytetext import text_slices

#: The normaliser and the split that this module computes, as a tokenizer file states them.
NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 250_000
#: The rank of two symbols that never merge.
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: printable bytes stand
    for themselves, the others for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Ranked merges of symbols, found by binary search over sorted pair keys."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.base = max(vocabulary.values()) + 1
        left, right, self.joined = (
            np.array([vocabulary[part] for part in parts], dtype=np.int64)
            for parts in zip(*((a, b, a + b) for a, b in merges))
        )
        keys = left * self.base + right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], NEVER)

    def apply(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``symbols``, given with the number of the word that each belongs to,
        in ascending order, until no word has a pair left."""
        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        done = [(symbols[:0], word[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            open_ = lowest != NEVER
            if not open_.all():
                done.append((symbols[~open_], word[~open_]))
                symbols, word, ranks, lowest = symbols[open_], word[open_], ranks[open_], lowest[open_]
            at = first_of_pairs(np.flatnonzero(ranks == lowest))
            symbols[at] = self.joined[ranks[at]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            # Only pairs with a merged symbol have a new rank.
            at -= np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]


def first_of_pairs(places: np.ndarray) -> np.ndarray:
    """Places of equal pairs that do not overlap: of three equal symbols in a row
    the first two merge."""
    index = np.arange(len(places))
    start = np.ones(len(places), dtype=bool)
    start[1:] = places[1:] != places[:-1] + 1
    return places[(index - np.maximum.accumulate(np.where(start, index, 0))) % 2 == 0]


class WordEncoder:
    """Encodes and decodes texts by a tokenizer file (its JSON text)."""

    def __init__(self, tokenizer: str):
        stated = json.loads(tokenizer)
        model, split = stated["model"], stated["pre_tokenizer"]["pretokenizers"][0]
        if stated["normalizer"]["normalizers"] != NORMALIZER or split["pattern"]["Regex"] != SPLIT:
            raise ValueError("the tokenizer file normalises or splits texts in another way")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.merges = Merges(vocabulary, model["merges"])
        self.inner, self.last = (
            np.array([vocabulary[letter + suffix] for letter in byte_letters()]) for suffix in ("", end)
        )
        self.special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self.tokens = {number: token for token, number in (vocabulary | self.special).items()}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.split = regex.compile(SPLIT).findall
        self.forget()

    def forget(self) -> None:
        self.known = {token: np.int32(number).tobytes() for token, number in self.special.items()}

    def words(self, text: str) -> list[str]:
        """The words of a text; a special token is a word of its own."""
        if not any(token in text for token in self.special):
            return self.split(normalised(text))
        parts = self.cut_special(text)
        return [w for part in parts for w in ([part] if part in self.special else self.split(normalised(part)))]

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        data = [word.encode() for word in words]
        lengths = np.array([len(d) for d in data])
        letters = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbols, ends = self.inner[letters], np.cumsum(lengths) - 1
        symbols[ends] = self.last[letters[ends]]
        ids, owner = self.merges.apply(symbols, np.repeat(np.arange(len(data)), lengths))
        ids = ids.astype(np.int32).tobytes()
        cuts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(data))))) * 4
        cuts = cuts.tolist()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        cut = [self.words(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := list(set().union(*cut).difference(self.known)):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as a vocabulary without a decoder reads."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def normalised(text: str) -> str:
    # Letter by letter, so a sigma at the end of a word stays the usual one.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def _encoder(digest: str, tokenizer: object) -> WordEncoder:
    return WordEncoder(tokenizer.value)


def encode_words(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """The documents with ``ids`` (an array of token ids) and ``decoded`` (the tokens
    that the ids stand for, joined by spaces) added; columns of these names are replaced.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows stay,
    and an empty table stays empty.  Letters that joined Unicode after version 15 may be
    cut from their neighbours or not, as the installed libraries know them.  The tokenizer file has a fixed size (3 MB), so it
    is read once and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stated = file.read()
    digest, shared = hashlib.sha256(stated.encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(stated)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(digest, shared)
        for batch in batches:
            for part in text_slices(batch, text):
                encoded = encoder.encode(part.column(text).to_pylist())
                ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
                decoded = [encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
                new = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "ids", "decoded"])

    docs = docs.drop("ids", "decoded")
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return docs.mapInArrow(convert, T.StructType(docs.schema.fields + fields))
