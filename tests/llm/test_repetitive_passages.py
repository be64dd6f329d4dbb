"""Shared passages in texts that repeat themselves, and all exact ones of real length."""

from __future__ import annotations

import os
import random
import re

import pytest

from quire.llm import jobs
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("shared", [["ha"] * 200, ["ha"] * 4000, "so it goes and so we sing".split() * 20])
def test_a_repetitive_stretch_is_one_passage(spark, tmp_path, shared):
    """Made-up texts: random words around a word or a refrain that goes on and on."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = [words(50) + shared + words(20), words(30) + shared + words(40), words(90)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [(r.doc_id, r.start, r.end, r.other_id, r.other_start, r.other_end) for r in jobs.shared_passages(spark, str(tmp_path)).collect()]
    assert found == [(1, 30, 30 + len(shared), 0, 50, 50 + len(shared))]


def test_all_exact_windows_are_covered(spark):
    """Every 50 words that an earlier document also holds lie in a passage."""
    folder = os.path.join(data_dir(), "sf0.01")
    covered = {}
    for r in jobs.shared_passages(spark, folder).collect():
        covered.setdefault(r.doc_id, []).append((r.start, r.end))
    seen, missed, count = {}, [], 0
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect():
        words = WORD.findall((text or "").lower())
        for i in range(len(words) - 49):
            if seen.setdefault(hash(tuple(words[i : i + 50])), doc_id) != doc_id:
                count += 1
                if not any(start <= i and i + 50 <= end for start, end in covered.get(doc_id, [])):
                    missed.append((doc_id, i))
    assert count > 10_000 and not missed
