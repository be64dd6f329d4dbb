"""Token ids with word ends against the library that the tokenizer file is made for."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quire.llm import jobs
from quire.llm.word_bpe import WordEncoder, encode_words
from tests.llm.plain import sha


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.default_word_tokenizer())


def test_random_texts(library):
    # Made up for the test: letters with several forms, special tokens and long repeats.
    rng = random.Random(2)
    parts = [*"aaabstΣσςİıß1²½é-'", "'ll", "'s ", " ", "\u0085", "é", "日本", "<|endoftext|>", "<|startoftext|>", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(3000)] + ["a" * 5000, "ab" * 4000, "-" * 3000]
    with open(jobs.default_word_tokenizer(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    want = library.encode_batch(texts, add_special_tokens=False)
    got = [np.frombuffer(ids, dtype=np.int32) for ids in encoder.encode(texts)]
    assert [ids.tolist() for ids in got] == [w.ids for w in want]
    assert [encoder.decode(ids) for ids in got] == [library.decode(w.ids, skip_special_tokens=False) for w in want]


@pytest.mark.parametrize("name", ["corpus", "odd_folder"])
def test_documents(spark, library, request, name):
    folder = request.getfixturevalue(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = []
    for r in docs:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(decoded)))
    got = [tuple(r) for r in jobs.word_pair_round_trip(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_other_columns_stay(odd_docs):
    encoded = encode_words(odd_docs.withColumnRenamed("id", "ids"), jobs.default_word_tokenizer())
    assert encoded.columns == [c for c in odd_docs.columns if c != "id"] + ["ids", "decoded"]
    assert encoded.count() == odd_docs.count()
    assert encode_words(odd_docs.limit(0), jobs.default_word_tokenizer()).count() == 0
