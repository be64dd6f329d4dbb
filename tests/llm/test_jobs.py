"""Each job against a plain computation over the same rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
import tiktoken
import xxhash

from quire.llm import bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(params=["corpus", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        jobs.importance_resampling,
        jobs.source_mix,
        jobs.toxicity_scores,
        jobs.exact_duplicates,
        jobs.simhash_duplicates,
        jobs.byte_pair_round_trip,
        jobs.order_fingerprints,
        jobs.byte_shards,
        jobs.repeated_passages,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_source_mix_meets_its_targets(spark, folder):
    docs = documents(spark, folder)
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), [5, 2, 1] * len(sizes)))
    # Share out in rounds what capped sources leave.
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if 3 * sizes[s] <= level * weights[s]}
        for s in full or open_:
            targets[s] = 3 * sizes[s] if full else level * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()

    rows = jobs.source_mix(spark, folder).collect()
    assert len(rows) == len(docs)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1
        if folder.endswith("sf0.001"):
            assert abs(taken[s] - targets[s]) <= 0.04 * targets[s]
    key = lambda r: (str(r.doc_id), r["size"], r.taken)
    assert sorted(map(key, rows)) == sorted(map(key, jobs.source_mix(spark, folder).collect()))


def test_source_mix_goes_on_after_a_long_document(spark, tmp_path):
    """Made-up texts: small sources, each with one document longer than its share."""
    rows = []
    for source in range(12):
        sizes = [900, *range(20, 60, 2)] if source % 3 == 2 else [300 + source] * 5
        rows += [(100 * source + i, "word " * n, f"s{source:02}") for i, n in enumerate(sizes)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    taken, targets = defaultdict(int), {}
    for r in jobs.source_mix(spark, str(tmp_path)).collect():
        taken[r.source] += r.taken
        targets[r.source] = r.target
    for source in (f"s{n:02}" for n in range(2, 12, 3)):
        assert abs(taken[source] - targets[source]) <= 0.01 * targets[source]


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for doc_id, text, _ in documents(spark, folder):
        groups[text].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, sha(text.encode())) for i in ids]
    assert sorted(map(str, map(tuple, jobs.exact_duplicates(spark, folder).collect()))) == sorted(map(str, want))


def test_simhash_duplicates(spark, folder):
    docs = documents(spark, folder)
    prints = {}
    for _, text, _ in docs:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text)]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[text] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {p: {p} for p in prints.values()}
    for p in list(group):
        for q in list(group):
            if (p ^ q).bit_count() <= 2 and group[p] is not group[q]:
                group[p] |= group[q]
                for x in group[q]:
                    group[x] = group[p]
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            root = id(group[prints[text]])
            first[root] = min(first.get(root, doc_id), doc_id)
    want = sorted(str((i, f"{prints[t]:016x}", first.get(id(group[prints[t]])))) for i, t, _ in docs)
    assert sorted(str(tuple(r)) for r in jobs.simhash_duplicates(spark, folder).collect()) == want


def test_byte_pairs_match_a_reference_encoder(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, lines)}
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = []
    for doc_id, text, _ in documents(spark, folder):
        ids = encoder.encode_ordinary(text)
        want.append((doc_id, len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)), sha(text.encode())))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in jobs.byte_pair_round_trip(spark, folder, path).collect())


def test_order_fingerprints(spark, corpus):
    docs = sorted(documents(spark, corpus))
    after = {a[0]: b[1] for a, b in pairwise([*docs, docs[0]])}
    rows = {r.doc_id: r for r in jobs.order_fingerprints(spark, corpus).collect()}
    assert len(rows) == len(docs)
    by_text, nearer = {}, 0
    for doc_id, text, _ in docs:
        r, half = rows[doc_id], len(text) // 2
        assert r.n_chars == len(text)
        assert r.edited_sha256 == sha((text[: len(text) - half] + after[doc_id][:half]).encode())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        nearer += r.near_edited > r.near_next
    assert nearer > 0.9 * len(docs)


def test_order_fingerprints_of_odd_rows(spark, odd_folder):
    rows = jobs.order_fingerprints(spark, odd_folder).collect()
    assert len(rows) == len(documents(spark, odd_folder))


def test_byte_shards(spark, folder):
    docs = documents(spark, folder)
    rows = jobs.byte_shards(spark, folder).collect()
    want = sorted(str((i, len(t.encode()) + 16, zlib.crc32(t.encode()))) for i, t, _ in docs)
    assert sorted(str((r.doc_id, r["size"], r.text_crc32)) for r in rows) == want
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    end = -1
    for shard in sorted(shards):
        own = sorted(shards[shard], key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert sum(r["size"] for r in own) <= total / jobs.SHARDS + largest
        ids = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert ids == sorted(ids) and ids[0] >= end
        end = ids[-1]


def test_resampling_keeps_good_texts(spark, corpus):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    rows = jobs.importance_resampling(spark, corpus).collect()
    drawn = {q: [r.drawn for r in rows if quality.get(r.doc_id) == q] for q in (0, 1)}
    assert sum(drawn[1]) > 0.95 * len(drawn[1]) and sum(drawn[0]) < 0.35 * len(drawn[0])


def test_resampling_of_odd_rows(spark, odd_folder):
    assert jobs.importance_resampling(spark, odd_folder).count() == len(documents(spark, odd_folder))


def test_toxicity_on_held_out_labels(spark, corpus):
    folder = os.path.join(os.path.dirname(corpus), "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in jobs.toxicity_scores(spark, folder).collect()]
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in toxic]
    bad, good = ([r.score for r in held if toxic[r.doc_id] == x] for x in (1, 0))
    ahead = sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good)
    assert ahead > 0.9


def test_toxicity_of_odd_rows(spark, odd_folder):
    rows = jobs.toxicity_scores(spark, odd_folder).collect()
    assert len(rows) == len(documents(spark, odd_folder)) and all(0 <= r.score <= 1 for r in rows)


def test_repeated_passages(spark, folder):
    docs = [(i, t.encode()) for i, t, _ in documents(spark, folder)]
    seen = defaultdict(int)
    for _, data in docs:
        for i in range(len(data) - 199):
            seen[hash(data[i : i + 200])] += 1
    want = []
    for doc_id, data in docs:
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[hash(data[i : i + 200])] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.append(str((doc_id, len(data), sum(gone), spans, sha(kept))))
    assert sorted(str(tuple(r)) for r in jobs.repeated_passages(spark, folder).collect()) == sorted(want)


def test_shared_passages(spark, tmp_path):
    """Made-up texts: random words with a planted passage, changed in a few places."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, short = words(60), words(20)
    changed = [w if i % 15 != 7 else "other" for i, w in enumerate(passage)]
    texts = {
        0: words(200),
        1: words(100) + passage + words(80),
        2: words(30) + passage + words(10),
        3: passage + words(50),
        4: words(70) + changed[:30] + ["more"] + changed[30:],
        5: words(90) + short + words(90),
        6: short + words(100),
        7: [],
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    spark.createDataFrame([*rows, (8, None), rows[0]], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.shared_passages(spark, str(tmp_path)).collect()}
    assert set(found) == {2, 3, 4} and {r.other_id for r in found.values()} == {1}
    for i, start in ((2, 30), (3, 0)):
        assert (found[i].start, found[i].end, found[i].other_start, found[i].similarity) == (start, start + 60, 100, 1.0)
    assert 0.8 <= found[4].similarity < 1 and found[4].end - found[4].start >= 50


def test_passages_after_a_long_gap_are_found(spark, tmp_path):
    """Made-up texts: two documents share a long passage and, after 90 other words, a shorter one."""
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    long, short = words(600), words(80)
    rows = [(i, " ".join(long + words(90) + short)) for i in range(2)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r.doc_id, r.start, r.end, r.other_id) for r in jobs.shared_passages(spark, str(tmp_path)).collect())
    assert found == [(1, 0, 600, 0), (1, 690, 770, 0)]


def shared(spark, folder, texts):
    """The passages of texts given as lists of words."""
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return jobs.shared_passages(spark, str(folder)).collect()


def test_passages_whose_halves_stand_in_earlier_documents(spark, tmp_path):
    """Made-up texts: for each passage two documents with one half and two with the whole."""
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for half in [25, 30, 45] * 10:
        a, b = words(half), words(half)
        texts += [words(40) + part + words(40) for part in (a, b, a + b, a + b)]
    found = {(r.doc_id, r.other_id): r.end - r.start for r in shared(spark, tmp_path, texts)}
    assert found == {(i + 3, i + 2): len(texts[i + 3]) - 80 for i in range(0, len(texts), 4)}


def test_passages_with_many_changed_words_are_found(spark, tmp_path):
    """Made-up texts: passages of 60 and 100 words with one word in 15 to 6 changed at random places."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for length, every in [(60, 15), (60, 10), (60, 8), (60, 6), (100, 8), (100, 6)] * 25:
        passage = words(length)
        # The ends stay, so that the length does.
        changed = set(rng.sample(range(4, length - 4), length // every))
        texts += [words(50) + passage + words(50), words(30) + [w if i not in changed else "new" for i, w in enumerate(passage)] + words(60)]
    found = {(r.doc_id, r.other_id) for r in shared(spark, tmp_path, texts)}
    assert found == {(i + 1, i) for i in range(0, len(texts), 2)}


def test_passages_close_to_other_shared_words_are_kept(spark, tmp_path):
    """Made-up texts: two documents share two stretches with different words between them."""
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts, want = [], set()
    for first, gap, second in [(55, 20, 24), (50, 25, 30), (52, 30, 52), (52, 35, 52), (24, 20, 55)] * 6:
        a, b = words(first), words(second)
        texts += [words(30) + a + words(gap) + b + words(30) for _ in range(2)]
        spans = [(30, 30 + first), (30 + first + gap, 30 + first + gap + second)]
        want |= {(len(texts) - 1, start, end) for start, end in spans if end - start >= 50}
    assert {(r.doc_id, r.start, r.end) for r in shared(spark, tmp_path, texts)} == want


def test_shared_passages_of_odd_rows(spark, odd_folder, empty_folder):
    pairs = {(r.doc_id, r.other_id) for r in jobs.shared_passages(spark, odd_folder).collect()}
    assert pairs == {(7, 6)}
    assert jobs.shared_passages(spark, empty_folder).count() == 0
