"""Runs and collapsed texts against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quire.llm.periodic import TREE_WORDS, collapse_repeats, find_runs
from tests.llm.plain import plain_runs, without_repeats


@pytest.mark.parametrize("least", [1, 2, 5, 12])
def test_runs_of_random_words(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randrange(40))]
            texts.append(words * rng.randint(1, 4) + words[:3])
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got = np.stack(find_runs(np.array(sum(texts, []), dtype=np.int64), owner, least), axis=1)
        before = np.cumsum([0, *map(len, texts)]).tolist()
        assert got.tolist() == [[s + b, n, q] for t, b in zip(texts, before) for s, n, q in plain_runs(t, least)]


def test_a_run_longer_than_a_tree_usually_is():
    words = np.arange(TREE_WORDS * 2) % 7
    assert [a.tolist() for a in find_runs(words, np.zeros_like(words), 12)] == [[0], [len(words)], [7]]


def test_collapsed_texts(spark, odd_docs):
    # Made up for the test: a refrain, a stuttered word, and a repeat too short to count.
    songs = ["la li lu " * 9 + "end", "so it goes  and " + "ha\t" * 12, "a b a b a b a b a b", "x " + "one two one " * 6]
    docs = odd_docs.unionByName(
        spark.createDataFrame([(100 + i, s) for i, s in enumerate(songs)], "doc_id long, text string"), allowMissingColumns=True
    ).withColumnRenamed("row", "runs")
    rows = collapse_repeats(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 30_000, 5000)]  # the long texts go round six times
        assert (r.n_words, [tuple(run) for run in r.runs]) == (len(words), runs)
        assert r.collapsed == without_repeats(words, runs)
    assert {r.collapsed for r in rows} >= {"la li lu end", "so it goes and ha", "a b a b a b a b a b"}


def test_no_documents(odd_docs):
    assert collapse_repeats(odd_docs.limit(0)).count() == 0
