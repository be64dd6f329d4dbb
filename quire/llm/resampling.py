"""Quality by importance resampling.

Two generative models of hashed n-grams are counted: one over texts of the wanted
kind, one over the whole raw corpus.  The log ratio of a text's probability under
the two is its importance weight.  Adding Gumbel noise to the log weights and
taking the k largest draws k documents without replacement in proportion to their
weights.

An n-gram is a word or a run of signs, or a pair of neighbouring words.  A word
that follows itself counts as one pair whatever the word, so that endless
repetition is as visible as any common n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.bytetext import WORDS, ByteTexts, byte_batches, mix
from quire.llm.tables import stored, whole_text
from quire.llm.totals import running_totals

#: N-grams are hashed to this many slots.
SLOTS = 1 << 16
#: Labelled texts that the target model is counted on, at most.
TARGET_SAMPLE = 20_000
#: Weights are those of a text with this many n-grams, whatever its length; else the small
#: errors of the two models would add up in long texts until they outweighed everything.
SCALE = 100.0
#: Added to each count of both models.
SMOOTHING = 1.0

#: Letters, digits and every byte of a non-ASCII character are 1, signs 2, white space 0.
_TOKENS = WORDS * np.uint8(2)
for _range in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _TOKENS[list(_range)] = 1


def ngram_slots(texts: ByteTexts) -> tuple[np.ndarray, np.ndarray]:
    """(slot, index of the text) of every n-gram in a batch."""
    starts, ends = texts.runs(_TOKENS)
    tokens = texts.hash(starts, ends)
    first, last = texts.runs(WORDS)
    words, owner = texts.hash(first, last), texts.text_of(first)
    inside = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[1:] == words[:-1]] = 1
    slots = np.concatenate([tokens, pairs[inside]]) % np.uint64(SLOTS)
    return slots.astype(np.int64), np.concatenate([texts.text_of(starts), owner[1:][inside]])


def count_models(texts: DataFrame) -> np.ndarray:
    """N-gram counts of a table (text, wanted): row 0 over all texts, row 1 over
    the wanted ones.  Each task sends one number per slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, SLOTS), dtype=np.int64)
        for batch in batches:
            wanted = batch["wanted"].to_numpy(dtype=bool)
            for first, part in byte_batches(batch["text"]):
                slots, owner = ngram_slots(part)
                counts[0] += np.bincount(slots, minlength=SLOTS)
                counts[1] += np.bincount(slots[wanted[first + owner]], minlength=SLOTS)
        used = np.flatnonzero(counts[0])
        yield pd.DataFrame({"slot": used, "raw": counts[0][used], "wanted": counts[1][used]})

    sums = texts.mapInPandas(count, "slot long, raw long, wanted long").groupBy("slot").agg(F.sum("raw"), F.sum("wanted"))
    models = np.zeros((2, SLOTS))
    for slot, raw, wanted in sums.collect():  # at most SLOTS rows
        models[:, slot] = raw, wanted
    return models


def log_ratio(models: np.ndarray, text: Column) -> Column:
    """log p(text | wanted) - log p(text | raw), scaled to SCALE n-grams; 0 for a text without any."""
    chances = (models + SMOOTHING) / (models + SMOOTHING).sum(axis=1, keepdims=True)
    ratios = np.log(chances[1] / chances[0])

    def score(texts: pd.Series) -> pd.Series:
        found = np.zeros(len(texts))
        for first, part in byte_batches(texts):
            slots, owner = ngram_slots(part)
            count = len(part.starts) - 1
            sums = np.bincount(owner, weights=ratios[slots], minlength=count)
            found[first : first + count] = SCALE * sums / np.maximum(np.bincount(owner, minlength=count), 1)
        return pd.Series(found)

    return F.pandas_udf(score, "double")(text)


def gumbel(seed: int, *keys: Column) -> Column:
    """Standard Gumbel noise from a seeded hash, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def _wanted(docs: DataFrame, labels: DataFrame, doc_id: str) -> DataFrame:
    """The ids of a bounded sample of labelled documents, with their label."""
    named = labels.select(F.col(doc_id).alias("_id"), F.col("quality").alias("_quality")).dropna().dropDuplicates(["_id"])
    return named.orderBy(F.xxhash64("_id"), "_id").limit(TARGET_SAMPLE)


def resampling_weights(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 17) -> DataFrame:
    """One row for each document: id, ``log_weight``, ``sort_key`` (the weight with
    Gumbel noise) and ``text_key`` (a hash of the text).

    ``labels`` has ``doc_id`` and ``quality``; documents with quality 1 are the
    target.  Without any the weights are those of two equal models, up to
    smoothing.  Null and empty texts weigh 0.
    """
    sample = F.broadcast(_wanted(docs, labels, doc_id).filter("_quality = 1"))
    marked = docs.select(F.col(doc_id).alias("_id"), whole_text(text).alias("text")).join(
        sample.withColumn("_wanted", F.lit(True)), "_id", "left"
    )
    models = count_models(marked.select("text", F.coalesce("_wanted", F.lit(False)).alias("wanted")))
    scored = docs.select(doc_id, log_ratio(models, whole_text(text)).alias("log_weight"), F.xxhash64(whole_text(text)).alias("text_key"))
    return stored(scored.withColumn("sort_key", F.col("log_weight") + gumbel(seed, F.col(doc_id), F.col("text_key"))), "resampling")


def target_size(weights: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> int:
    """How many documents to draw: as many as weigh more than the cut that best
    parts the labelled documents of quality 1 from those of quality 0.

    Between the two, the cut lies where the shares of wrongly placed documents
    of either kind add up to the least.  Without both kinds every document is drawn.
    """
    known = weights.join(F.broadcast(_wanted(weights, labels, doc_id)), F.col(doc_id) == F.col("_id"))
    rows = known.select("log_weight", "_quality").collect()  # at most TARGET_SAMPLE labelled ids
    good = np.sort([r[0] for r in rows if r[1] == 1])
    poor = np.sort([r[0] for r in rows if r[1] == 0])
    if not len(good) or not len(poor):
        return weights.count()
    cuts = np.unique(np.concatenate([good, poor]))
    cuts = np.concatenate([[cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2])
    wrong = np.searchsorted(good, cuts) / len(good) + 1 - np.searchsorted(poor, cuts) / len(poor)
    return weights.filter(F.col("log_weight") > F.lit(float(cuts[wrong.argmin()]))).count()


def resample(weights: DataFrame, size: int) -> DataFrame:
    """Add ``drawn``: whether the row is among the ``size`` largest sort keys.  Rows
    that repeat both id and text have one key and are drawn together."""
    ranked = running_totals(weights.withColumn("_one", F.lit(1)), [-F.col("sort_key")], "_one", "resampling-order")
    least = ranked.filter(F.col("row_before") < size).agg(F.min("sort_key")).scalar()
    return weights.withColumn("drawn", F.coalesce(F.col("sort_key") >= least, F.lit(False)))


def keep_resampled(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn documents, with all their columns."""
    weights = resampling_weights(docs, labels, doc_id, text)
    drawn = resample(weights, target_size(weights, labels, doc_id)).filter("drawn")
    drawn = stored(drawn.select(F.col(doc_id).alias("_id"), F.col("text_key").alias("_key")).distinct(), "resampling-drawn")
    row = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(whole_text(text)).alias("key"))
    return row.join(drawn, row["id"].eqNullSafe(drawn["_id"]) & (row["key"] == drawn["_key"]), "left_semi").select("row.*")
