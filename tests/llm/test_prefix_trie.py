"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quire.llm.prefix_trie import id_digests, ordered_turns, prefix_trie
from tests.llm.plain import plain_trie, sha

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def trie(spark, rows):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = prefix_trie(turns, ordered_turns(turns)).collect()
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in found}


def by_conversation(rows):
    found = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(c, []).append((role or "", text or ""))
    return found


def test_random_conversations(spark):
    # Made up for the test: few different turns, so that many beginnings are shared.
    rng = random.Random(5)
    rows = [
        (c, rng.choice([None, t]), rng.choice(["user", "", None]), rng.choice(["a", "bé", "", None]))
        for c in range(-3, 60)
        for t in range(rng.choice([1, 2, 3, 9, 16]))
    ]
    rows += [(70, t, "user", "again") for t in range(65)] + [(71, t, "user", "again") for t in range(70)]
    rows += rows[:5]  # repeated rows are turns of their own
    assert trie(spark, rows) == plain_trie(by_conversation(rows))


def test_turnless_and_missing_conversations(spark):
    turns = spark.createDataFrame([(None, 0, "user", "lost", 1, "x"), (5, 0, "user", "hi", 1, "x")], SCHEMA)
    ids = spark.createDataFrame([(5,), (4,), (4,)], "conv_id long")
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(ids, ordered_turns(turns)).collect()}
    assert found == plain_trie({4: [], 5: [("user", "hi")]})
    assert trie(spark, [(5, 0, "user", "hi")]) == plain_trie({5: [("user", "hi")]})
    none = turns.limit(0)
    assert prefix_trie(none, ordered_turns(none)).count() == 0


@pytest.mark.parametrize("bits", [0, 3, 16])
def test_digests_of_many_ids(spark, bits):
    ends = spark.range(-50, 300).select(F.col("id").alias("conv_id"), (F.abs("id") % 2).cast("string").cast("binary").alias("node"))
    want = {str(n).encode(): sha(",".join(str(i) for i in range(-50, 300) if i % 2 == n)) for n in (0, 1)}
    assert {bytes(r.node): r.ends_sha256 for r in id_digests(ends, bits).collect()} == want
