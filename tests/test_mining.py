"""Approximate, similarity and learning jobs against brute-force answers.

Small poems are built here with planted reprints, shared lines and repeated
texts; all of the verse is made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from quire.operators import analytics as an
from quire.operators import approx, learning, similarity
from quire.sources.corpus import open_corpus

from tests.conftest import data_dir

LINE_SCHEMA = "line_id long, poem_id long, line_number int, line_content string"
POEM_SCHEMA = "poem_id long, author_id long, poem_title string, line_count int, source_title string"
AUTHOR_SCHEMA = "author_id long, author_name string"


def _corpus(spark, texts: dict[int, list[str | None]], author_of: dict[int, int] | None = None):
    rows, lid = [], 0
    for pid, ls in texts.items():
        for n, line in enumerate(ls, start=1):
            lid += 1
            rows.append((lid, pid, n, line))
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    author_of = author_of or {pid: 1 for pid in texts}
    poems = spark.createDataFrame(
        [(pid, author_of[pid], f"P{pid}", len(ls), None) for pid, ls in texts.items()], POEM_SCHEMA
    )
    return lines, poems


VOCAB = [f"w{i}" for i in range(400)]


def _random_poem(rng: random.Random, n_lines: int = 6, width: int = 7) -> list[str]:
    return [" ".join(rng.choice(VOCAB) for _ in range(width)) for _ in range(n_lines)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = {pid: _random_poem(rng) for pid in range(1, 41)}
    # Reprints with a few changed words, and an exact copy.
    for src, dst in [(1, 101), (2, 102), (3, 103), (4, 104)]:
        copy = list(texts[src])
        copy[0] = copy[0].replace(copy[0].split()[0], "changed")
        texts[dst] = copy
    texts[105] = list(texts[5])
    lines, poems = _corpus(spark, texts)
    got = {(r.poem_a, r.poem_b): r.jaccard for r in similarity.near_duplicate_poems(lines, poems).collect()}

    sets = {pid: {w for line in ls for w in line.lower().split(" ") if w} for pid, ls in texts.items()}
    sets = {p: s for p, s in sets.items() if len(s) >= 10}
    exact = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.7:
                exact[(a, b)] = j
    assert set(got) <= set(exact)
    for pair, j in got.items():
        assert math.isclose(j, exact[pair])
    strong = [p for p, j in exact.items() if j >= 0.8]
    assert strong and sum(p in got for p in strong) >= 0.95 * len(strong)


def test_common_words_alone_make_no_candidates(spark):
    rng = random.Random(4)
    common = " ".join(f"c{i}" for i in range(20))
    texts = {pid: [common, " ".join(f"r{rng.randrange(10**6)}" for _ in range(12))] for pid in range(1, 121)}
    texts[200] = [common, texts[1][1].rsplit(" ", 1)[0]]  # one word fewer than poem 1
    lines, poems = _corpus(spark, texts)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # each poem spans several batches
    try:
        sketched = similarity.sketched_poems(lines, poems, 10, bands=27, rows_per_band=6).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert sorted(r.poem_id for r in sketched) == sorted(texts)
    keys = {r.poem_id: set(r["keys"]) for r in sketched}
    met = sum(bool(keys[a] & keys[b]) for a in keys for b in keys if a < b)
    found = {(r.poem_a, r.poem_b) for r in similarity.candidate_pairs(spark.createDataFrame(sketched), 0.7).collect()}
    assert met > 1000 and (1, 200) in found and len(found) < met / 100


def test_shared_line_clusters_are_components(spark):
    long_a = "the river keeps the lamps of evening burning low"
    long_b = "and every bell along the harbour answers once"
    texts = {
        1: [long_a, "x"],
        2: ["y", long_a.upper()],
        3: [long_b, "z"],
        4: [long_b],
        5: ['"' + long_a + '"', long_b],  # quotes are cleaned away: joins 1-2 with 3-4
        6: ["short line", "short line"],
        7: ["short line"],
        8: ["another line entirely alone in its poem here"],
    }
    lines, poems = _corpus(spark, texts)
    got = {r.poem_id: (r.cluster_id, r.size) for r in similarity.shared_line_clusters(lines, poems).collect()}
    assert got == {p: (1, 5) for p in [1, 2, 3, 4, 5]}


def test_connected_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "src long, dst long")
    got = {r.node: r.label for r in similarity.connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 61))
    assert got[100] == got[101] == 100


def test_duplicate_poem_texts(spark):
    texts = {
        1: ["O rose", "thou art sick"],
        2: ["O rose", "", "thou art sick!"],  # same text once cleaned
        3: ["thou art sick", "O rose"],  # same lines, other order
        4: ["O Rose", "thou art sick"],  # case differs
        5: ["O rose", "thou art sick"],
        6: ["* * *"],  # nothing kept
        7: ["* * *"],
    }
    lines, poems = _corpus(spark, texts)
    got = {r.poem_id: r.group_id for r in similarity.duplicate_poem_texts(lines, poems).collect()}
    assert got == {1: 1, 2: 1, 5: 1}


def test_line_ranks_split_long_poems(spark):
    rows = [(i, 1, n, f"l{n}") for i, n in enumerate([5, 1, 3, 3, 2000, 1025, 7], start=1)]
    kept = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.line_id: r.rank for r in similarity.line_ranks(kept, block=1024).collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    assert got == {r[0]: k for k, r in enumerate(order, start=1)}


def test_author_similarity_brute_force(spark):
    texts = {
        1: ["apple pear plum apple"],
        2: ["apple pear plum"],
        3: ["stone river stone"],
        4: ["river stone apple"],
        5: ["plum plum plum"],
    }
    author_of = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    lines, poems = _corpus(spark, texts, author_of)
    authors = spark.createDataFrame([(i, f"A{i}") for i in range(1, 6)], AUTHOR_SCHEMA)
    stops = spark.createDataFrame([("the", "standard")], "word string, list_name string")
    got = similarity.author_similarity(lines, poems, authors, stops, block_size=2).collect()
    vec = {f"A{a}": Counter(w for line in texts[a] for w in line.split()) for a in author_of}

    def cos(x, y):
        num = sum(x[w] * y[w] for w in x)
        return num / math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))

    for name in vec:
        others = sorted(((cos(vec[name], vec[o]), o) for o in vec if o != name), key=lambda t: (-t[0], t[1]))[:3]
        mine = sorted([r for r in got if r.author_name == name], key=lambda r: r.position)
        assert [r.other_author for r in mine] == [o for _, o in others]
        for r, (c, _) in zip(mine, others):
            assert math.isclose(r.similarity, c, abs_tol=1e-9)


def test_sample_is_reproducible_and_sized(spark, sf001):
    poems = open_corpus(spark, sf001).poems
    a = {r.poem_id for r in approx.sample_poems(poems, seed=5).collect()}
    b = {r.poem_id for r in approx.sample_poems(poems.repartition(7), seed=5).collect()}
    assert a == b
    per_cat = approx.sample_poems(poems, seed=5).groupBy("length_category").count().collect()
    sizes = {r.length_category: r.poem_count for r in an.length_distribution(poems).collect()}
    for r in per_cat:
        n = sizes[r.length_category]
        assert abs(r["count"] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, scale):
    c = open_corpus(spark, os.path.join(data_dir(), scale))
    est = approx.approx_distinct_words(c.lines, c.poems).first()
    words = an.word_counts(c.lines, c.poems).filter(F.col("word") != "")
    exact = words.count()
    tokens = words.agg(F.sum("frequency")).first()[0]
    assert est.tokens == tokens
    assert abs(est.distinct_words - exact) <= 0.02 * exact

    exact_div = {r.poem_id: r.unique_words for r in an.word_diversity(c.lines, c.poems).collect()}
    approx_div = {r.poem_id: r.unique_words for r in approx.approx_word_diversity(c.lines, c.poems).collect()}
    assert set(exact_div) == set(approx_div)
    for pid, n in exact_div.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(approx_div[pid] - n) <= bound


def test_quantiles_within_rank_bounds(spark, sf001):
    c = open_corpus(spark, sf001)
    got = {r.author_name: r for r in approx.line_count_quantiles(c.poems, c.authors).collect()}
    joined = an.poems_with_authors(c.poems, c.authors).where(F.col("line_count").isNotNull())
    values: dict[str, list[int]] = {}
    for r in joined.select("author_name", "line_count").collect():
        values.setdefault(r.author_name, []).append(r.line_count)
    assert set(got) == set(values)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[name].poems == n
        tol = max(1, 0.01 * n)
        for q, v in [(0.5, got[name].p50), (0.9, got[name].p90)]:
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= tol + 1


def test_heavy_hitters_within_bounds(spark, sf001):
    c = open_corpus(spark, sf001)
    exact = {r.word: r.frequency for r in an.theme_word_frequency(c.lines, c.poems, c.stop_words).collect()}
    total = sum(exact.values())
    c50 = sorted(exact.values(), reverse=True)[49]
    got = {r.word: r.frequency for r in approx.heavy_theme_words(c.lines, c.poems, c.stop_words).collect()}
    assert len(got) <= 50
    assert all(abs(exact[w] - f) <= 0.001 * total for w, f in got.items())
    assert all(w in got for w, f in exact.items() if f > c50 + 0.002 * total)


def test_many_copies_of_a_poem_are_compared_once(spark):
    rng = random.Random(9)
    original = _random_poem(rng)
    variant = [original[0].replace(original[0].split()[0], "changed"), *original[1:]]
    texts = {pid: original for pid in range(1, 31)} | {pid: variant for pid in range(31, 36)}
    lines, poems = _corpus(spark, texts)
    reps = similarity.same_sets(similarity.poem_word_sets(lines, poems), "word")
    assert sorted({r.first_id for r in reps.collect()}) == [1, 31]
    pairs = {(r.poem_a, r.poem_b): r.jaccard for r in similarity.near_duplicate_poems(lines, poems).collect()}
    assert set(pairs) == {(a, b) for a in texts for b in texts if a < b}
    assert all((j == 1.0) == ((a <= 30) == (b <= 30)) for (a, b), j in pairs.items())


def test_attribution_accuracy(spark, sf001):
    c = open_corpus(spark, sf001)
    pred = learning.author_attribution(c.lines, c.poems, c.authors)
    cands = {r.author_name for r in learning.attribution_candidates(c.poems, c.authors, 12).collect()}
    rows = pred.collect()
    assert rows and all(r.predicted_author in cands for r in rows)
    assert all(r.poem_id % 5 == 0 for r in rows)
    assert learning.attribution_accuracy(pred, c.poems, c.authors).first().accuracy >= 0.6


def test_theme_vectors_hold_no_zeros(spark):
    entries = spark.createDataFrame([(1, [(3, 2.0), (700, 1.0)])], "poem_id long, e array<struct<term:int,frequency:double>>")
    vectors = entries.select("poem_id", array_to_vector(learning._spread("e", 1024)).alias("_all"))
    assert learning._sparse(vectors).first().features == SparseVector(1024, {3: 2.0, 700: 1.0})
    assert isinstance(learning._sparse(vectors).first().features, SparseVector)


def test_theme_topics_shape(spark):
    rng = random.Random(11)
    texts = {pid: _random_poem(rng, 4, 6) for pid in range(1, 31)}
    lines, poems = _corpus(spark, texts)
    stops = spark.createDataFrame([("the", "standard")], "word string, list_name string")
    out = learning.theme_topics(lines, poems, stops, topics=3, slots=50, max_iter=5).collect()
    by_poem: dict[int, float] = {}
    for r in out:
        by_poem[r.poem_id] = by_poem.get(r.poem_id, 0.0) + r.weight
        assert 0 <= r.topic < 3 and len(r.topic_words) == 10
    assert set(by_poem) == set(texts)
    assert all(math.isclose(v, 1.0, abs_tol=1e-6) for v in by_poem.values())


def test_planted_topics_are_named_by_their_own_words(spark):
    # Made up for the test: half of the poems are about the sea, half about a garden.
    rng = random.Random(12)
    themes = [[f"{kind}{i}" for i in range(12)] for kind in ("wave", "rose")]
    texts = {pid: [" ".join(rng.choices(themes[pid % 2], k=8)) for _ in range(6)] for pid in range(60)}
    lines, poems = _corpus(spark, texts)
    stops = spark.createDataFrame([("the", "standard")], "word string, list_name string")
    out = learning.theme_topics(lines, poems, stops, topics=2, top_words=6, max_iter=50).collect()
    for pid in texts:
        best = max((r for r in out if r.poem_id == pid), key=lambda r: r.weight)
        assert set(best.topic_words) <= set(themes[pid % 2])
