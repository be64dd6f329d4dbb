"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned from labelled texts: whole words, and word beginnings that
catch inflected forms, which are far more common in toxic texts.  The features of
a text are the density of these terms, how many of them stand near a
second-person pronoun, and the rates of capitals, punctuation and words that mix
letters with digits or signs.  Boosted trees score the features, and isotonic
regression on labelled texts that the trees did not see turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.bytetext import WORDS, ByteTexts, byte_batches
from quire.llm.tables import stored, whole_text

#: Labelled texts that the lexicon and the trees are fitted on, at most.
SAMPLE = 20_000
#: Terms that the lexicon holds, at most: those in the most toxic texts of the sample.
LEXICON_TERMS = 5_000
#: Lengths in bytes of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5, 6)
#: A term counts as aimed at the reader within so many words of a pronoun.
NEAR = 5
#: Second-person pronouns in English, German, French and Spanish.
PRONOUNS = "you your yours du dich dir dein ihr euch tu te toi ton vous votre ti tus usted ustedes vosotros".split()
FEATURES = ["terms", "density", "aimed", "capitals", "punctuation", "obfuscated", "length"]

_LETTERS = np.zeros(256, dtype=np.uint8)
for _range in (range(65, 91), range(97, 123), range(128, 256)):
    _LETTERS[list(_range)] = 1


def _terms(texts: ByteTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter run: its start, the hash of the word, and the hashes of its
    beginnings (0 where the word is shorter), one row for each length."""
    starts, ends = texts.runs(_LETTERS)
    whole = texts.hash(starts, ends)
    parts = np.stack([np.where(ends - starts >= n, texts.hash(starts, np.minimum(starts + n, ends)), 0) for n in BEGINNINGS])
    return starts, whole, parts


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of the terms that mark toxic texts, from (text, toxic) rows.

    A term must be in 3 toxic texts and in 0.5% of them, and its log odds must
    exceed 1 by a margin for chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(dtype=bool)
            for first, part in byte_batches(batch["text"], lower=True):
                starts, whole, parts = _terms(part)
                owner = part.text_of(starts)
                seen = np.unique(np.stack([np.concatenate([whole, *parts]), np.tile(owner, 1 + len(parts)).astype(np.uint64)]), axis=1)
                term, at = np.unique(seen[0], return_inverse=True)
                hit = toxic[first + seen[1].astype(np.int64)]
                bad = np.bincount(at, weights=hit, minlength=len(term)).astype(np.int64)
                all_ = np.bincount(at, minlength=len(term))
                yield pd.DataFrame({"term": term.view(np.int64), "bad": bad, "good": all_ - bad})

    bad, good = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    b, g = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(b / (bad + 1)) - F.log(g / (good + 1)) - 1.64 * F.sqrt(1 / b + 1 / g)
    counts = labelled.mapInPandas(count, "term long, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    chosen = counts.filter((F.col("bad") >= max(3, 0.005 * bad)) & (odds > 1) & (F.col("term") != 0))
    terms = [r["term"] for r in chosen.orderBy(F.col("bad").desc(), "term").limit(LEXICON_TERMS).collect()]
    return np.sort(np.array(terms, dtype=np.int64).view(np.uint64))


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(known):
        return np.zeros(values.shape, dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def dense_features(lexicon: np.ndarray, text: Column) -> Column:
    """The features of a text as an array of doubles in the order of FEATURES; all 0 for an empty text."""
    table = ByteTexts([p.encode() for p in PRONOUNS])
    pronouns = np.sort(table.hash(table.starts[:-1], table.starts[1:]))

    def measure(texts: pd.Series) -> pd.Series:
        found = np.zeros((len(texts), len(FEATURES)))
        capitals = texts.str.count(r"[A-Z]").to_numpy()
        for first, part in byte_batches(texts, lower=True):
            count = len(part.starts) - 1
            starts, whole, parts = _terms(part)
            owner = part.text_of(starts)
            per_text = lambda x: np.bincount(owner, weights=x, minlength=count)
            hits = _within(whole, lexicon) | _within(parts, lexicon).any(axis=0)
            words = per_text(np.ones(len(starts)))
            # How many pronouns stand within NEAR words, by running counts; those of neighbouring texts do not count.
            where = np.flatnonzero(_within(whole, pronouns))
            low = np.searchsorted(where, np.maximum(np.arange(len(starts)) - NEAR, np.searchsorted(owner, owner)))
            high = np.searchsorted(where, np.minimum(np.arange(len(starts)) + NEAR + 1, np.searchsorted(owner, owner, side="right")))
            begin, _ = part.runs(WORDS)
            tokens = np.bincount(part.text_of(begin), minlength=count)
            sizes = np.maximum(np.diff(part.starts), 1)
            lettered = np.concatenate(([0], np.cumsum((_LETTERS[part.data] == 0) & (WORDS[part.data] == 1))))
            signs = lettered[part.starts[1:]] - lettered[part.starts[:-1]]
            hit_count = per_text(hits)
            found[first : first + count] = np.stack(
                [
                    hit_count,
                    hit_count / np.maximum(words, 1),
                    per_text(hits & (high > low)) / np.maximum(words, 1),
                    capitals[first : first + count] / sizes,
                    signs / sizes,
                    np.maximum(words - tokens, 0) / np.maximum(tokens, 1),
                    np.log1p(tokens),
                ],
                axis=1,
            )
        return pd.Series(list(found))

    return F.pandas_udf(measure, "array<double>")(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``score``) for every document; ``score`` is the chance, 0 to 1, that a
    text like this is labelled toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are passed
    over and repeated ids count once.  At most SAMPLE of them are used, drawn by a
    hash of the id: four fifths fit the lexicon and the trees, the rest the
    calibration.  When either part lacks toxic or clean texts, every score is the
    share of toxic labels.  Null and empty texts are scored as texts without
    words.  Repeated rows stay repeated; an empty table gives an empty result.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["_id"])
    known = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE))
    fold = F.pmod(F.xxhash64(F.lit(5), "_id"), F.lit(5))
    own = docs.select(F.col(doc_id).alias("_id"), whole_text(text).alias("text"))
    labelled = stored(own.join(known, "_id").withColumn("fold", fold), "toxicity-labelled")
    sizes = {(r["fitted"], r["toxic"]): r["count"] for r in labelled.groupBy((F.col("fold") > 0).alias("fitted"), "toxic").count().collect()}
    if len(sizes) < 4:
        share = sum(n for (_, toxic), n in sizes.items() if toxic) / max(1, sum(sizes.values()))
        return docs.select(doc_id, F.lit(float(share)).alias("score"))

    lexicon = learn_lexicon(labelled.filter("fold > 0").select("text", "toxic"))
    spread = lambda df: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.select("*", *[F.col("dense")[i].alias(name) for i, name in enumerate(FEATURES)])
    )
    train = stored(labelled.select("toxic", "fold", dense_features(lexicon, F.col("text")).alias("dense")), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=3).fit(spread(train.filter("fold > 0")))
    raw = lambda df: trees.transform(spread(df)).withColumn("raw", vector_to_array("probability")[1])
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="even").fit(raw(train.filter("fold = 0")))
    scored = calibrated.transform(raw(docs.select(F.col(doc_id).alias("_id"), dense_features(lexicon, whole_text(text)).alias("dense"))))
    # Isotonic steps give many texts the same chance; a trace of the raw score keeps their order.
    return scored.select(F.col("_id").alias(doc_id), (F.col("even") * 0.99 + F.col("raw") * 0.01).alias("score"))
