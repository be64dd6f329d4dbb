"""Fingerprints, resampling weights and toxicity features against plain computations."""

from __future__ import annotations

import math
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quire.llm.bytetext import ByteTexts
from quire.llm.order_minhash import SKETCH_BITS, likeness, order_minhash
from quire.llm.resampling import SCALE, SLOTS, SMOOTHING, count_models, log_ratio
from quire.llm.toxicity import BEGINNINGS, NEAR, PRONOUNS, dense_features

# Made-up texts for the tests: repeated words, signs, other scripts, no words at all.
TEXTS = [
    "You are a grumble, you GRUMBLE! And your g.r.u.m.b.l.e too",
    "the river runs to the sea the river runs to the sea",
    "ha ha ha ha ha ha -- ha",
    "été à Paris, 日本 (x2) été à Paris",
    "one",
    "?!",
    " \t\n",
    "",
]


def signed(x: int, bits: int = 64) -> int:
    return x - (1 << bits) if x >> (bits - 1) else x


def hashed(*values: tuple[str, int]) -> int:
    """The 64-bit hash of several numbers: each is hashed with the hash before it as its seed."""
    seed = 42
    for kind, value in values:
        seed = xxhash.xxh64_intdigest(struct.pack(kind, value), seed)
    return seed


def plain_fingerprint(text: str) -> list[int]:
    words = [signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    seen, sketches = Counter(), defaultdict(list)
    for place in range(len(words)):
        kmer = signed(hashed(*[("<q", w) for w in words[place : place + 2]]) >> 32, 32)
        value = hashed(("<q", kmer), ("<i", seen[kmer])) >> 32
        seen[kmer] += 1
        sketches[value >> (32 - SKETCH_BITS)].append((value, place))
    found = []
    for sketch, values in sketches.items():
        in_text_order = sorted(sorted(values)[:2], key=lambda v: v[1])
        pair = hashed(*[("<q", signed(value, 32)) for value, _ in in_text_order])
        found.append(sketch << 32 | pair & 0xFFFFFFFF)
    return sorted(found)


def test_fingerprints_match_a_plain_computation(spark):
    words = random.Random(3)
    texts = [*TEXTS, " ".join(str(words.randrange(40)) for _ in range(2000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", order_minhash(F.col("text")).alias("f")).collect()
    assert {r.i: sorted(r.f) for r in rows} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_fingerprints_see_the_order_of_a_text(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(3000)}" for _ in range(800)]
    blocks = [words[i : i + 20] for i in range(0, 800, 20)]
    draw.shuffle(blocks)
    edited = [*words[:400], "new", *words[401:]]
    texts = [" ".join(t) for t in (words, sum(blocks, []), edited)]
    df = spark.createDataFrame([tuple(texts)], "a string, moved string, edited string")
    one = df.select(*[likeness(order_minhash(F.col("a")), order_minhash(F.col(c))).alias(c) for c in ("moved", "edited")]).first()
    # The words and nearly all word pairs are the same in both.
    assert one.moved < 0.6 and one.edited > 0.85


def ngrams(text: str) -> list:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
    tokens = re.findall(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0D]+", text.encode())
    return tokens + [(a, b) if a != b else "repeated" for a, b in zip(words, words[1:])]


def test_resampling_weights_match_a_plain_computation(spark):
    rows = [(i, t, i in (1, 3)) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "i int, text string, wanted boolean")
    got = {r.i: r.w for r in df.select("i", log_ratio(count_models(df.select("text", "wanted")), F.col("text")).alias("w")).collect()}
    raw = Counter(g for _, t, _ in rows for g in ngrams(t))
    wanted = Counter(g for _, t, w in rows if w for g in ngrams(t))
    chance = lambda counts, g: (counts[g] + SMOOTHING) / (counts.total() + SMOOTHING * SLOTS)
    for i, text, _ in rows:
        own = ngrams(text)
        want = SCALE * sum(math.log(chance(wanted, g) / chance(raw, g)) for g in own) / max(1, len(own))
        assert math.isclose(got[i], want, abs_tol=1e-6), text


def test_toxicity_features_match_a_plain_computation(spark):
    lexicon = [b"grumble", b"rive"]
    table = ByteTexts(lexicon)
    hashes = np.sort(table.hash(table.starts[:-1], table.starts[1:]))
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").select("i", dense_features(hashes, F.col("text")).alias("f")).collect()
    for i, found in rows:
        text = TEXTS[i].encode()
        words = re.findall(rb"[a-z\x80-\xff]+", text.lower())
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", text)
        hits = [w in lexicon or any(w[:n] in lexicon for n in BEGINNINGS if len(w) >= n) for w in words]
        you = [w.decode() in PRONOUNS for w in words]
        aimed = sum(h and any(you[max(0, at - NEAR) : at + NEAR + 1]) for at, h in enumerate(hits))
        want = [
            sum(hits),
            sum(hits) / max(1, len(words)),
            aimed / max(1, len(words)),
            len(re.findall(rb"[A-Z]", text)) / max(1, len(text)),
            len(re.findall(rb"[^A-Za-z\x80-\xff\x20\x09-\x0D]", text)) / max(1, len(text)),
            max(0, len(words) - len(tokens)) / max(1, len(tokens)),
            math.log1p(len(tokens)),
        ]
        assert np.allclose(found, want), (TEXTS[i], found, want)
