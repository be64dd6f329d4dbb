"""Order MinHash: document fingerprints that feel the order of the text.

A plain MinHash only sees which word pairs a text has.  Here each k-mer (a word
and the one after it) carries its occurrence number, so repeats count, and each
of ``SKETCHES`` sketches takes the two k-mers with the smallest hashes and hashes
them in the order in which they stand in the text.  Two texts share a sketch when
both k-mers are in both texts in the same order, so moved and edited passages
lower the likeness, as they raise the edit distance.

One hash deals the k-mers to the sketches instead of one hash per sketch, so a
text is read once.  All steps are column expressions on arrays of longs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import whole_text

#: Sketches, a power of two: the highest SKETCH_BITS of a hash name its sketch.
SKETCH_BITS = 6
SKETCHES = 1 << SKETCH_BITS


def _named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _high(x: Column) -> Column:
    return F.shiftright(x, 32)


def _packed(hash_: Column, place: Column) -> Column:
    """The upper half of a hash and a place in one long, so that longs sort by hash and then by place."""
    return F.shiftleft(_high(hash_), 32).bitwiseOR(place.cast("long"))


def _sketch_of(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - SKETCH_BITS)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: an array with one long for each sketch that has
    a k-mer, made of the sketch's number and its hash.  Texts of few words fill few
    sketches; a text without words has an empty fingerprint."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def kmers(h: Column) -> Column:
        return F.transform(h, lambda x, i: _packed(F.xxhash64(x, F.get(h, i + 1)), i))

    def numbered(s: Column) -> Column:
        """Equal k-mers are neighbours in ``s``; the occurrence number is how many stand before."""

        def number(x: Column, i: Column) -> Column:
            same = lambda back: F.coalesce(_high(F.get(s, i - back)) == _high(x), F.lit(False))
            # Binary search for the start of the neighbours that are equal.
            steps = F.transform(
                F.sequence(F.floor(F.log2(F.size(s))).cast("int"), F.lit(0), F.lit(-1)), lambda e: F.pow(F.lit(2), e).cast("int")
            )
            step = lambda back, more: F.when(same(back + more), back + more).otherwise(back)
            return F.when(~same(F.lit(1)), F.lit(0)).otherwise(F.aggregate(steps, F.lit(0), step))

        return F.transform(s, lambda x, i: _packed(F.xxhash64(_high(x), number(x, i)), x.bitwiseAND(0xFFFFFFFF)))

    def smallest(s: Column) -> Column:
        """The first two of each sketch."""
        return F.filter(s, lambda x, i: F.coalesce(_sketch_of(F.get(s, i - 2)) != _sketch_of(x), F.lit(True)))

    def tuples(s: Column) -> Column:
        place = lambda x: x.bitwiseAND(0xFFFFFFFF)

        def value(x: Column, i: Column) -> Column:
            other = F.get(s, i + 1)
            pair = (
                F.when(F.coalesce(_sketch_of(other) != _sketch_of(x), F.lit(True)), F.xxhash64(_high(x)))
                .when(place(x) < place(other), F.xxhash64(_high(x), _high(other)))
                .otherwise(F.xxhash64(_high(other), _high(x)))
            )
            first = F.coalesce(_sketch_of(F.get(s, i - 1)) != _sketch_of(x), F.lit(True))
            return F.when(first, F.shiftleft(_sketch_of(x), 32).bitwiseOR(pair.bitwiseAND(0xFFFFFFFF)))

        return F.filter(F.transform(s, value), lambda v: v.isNotNull())

    ordered = F.sort_array(_named(hashes, kmers))
    ranked = F.sort_array(_named(ordered, numbered))
    return _named(_named(ranked, smallest), tuples)


def likeness(a: Column, b: Column) -> Column:
    """The share of sketches that agree, of those filled in either fingerprint; 1 for two empty ones."""
    sketches = lambda x: F.transform(x, lambda v: F.shiftright(v, 32))
    filled = F.size(F.array_union(sketches(a), sketches(b)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / filled)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: ten hex digits for each sketch."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 10, "0")), "")


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every document.  Null texts count as empty; repeated
    rows stay repeated; an empty table gives an empty result."""
    return docs.select(doc_id, order_minhash(whole_text(text)).alias("fingerprint"))
