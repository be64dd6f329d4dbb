"""Models learned from the corpus: author attribution and latent themes.

Author attribution is multinomial Naive Bayes written as joins and
aggregates, so training and scoring are ordinary distributed aggregations:

    score(poem, a) = log P(a) + n(poem) * log(alpha / (N_a + alpha * |V|))
                     + sum over words w of poem: tf(w) * log(1 + N_aw / alpha)

where N_aw counts w in the training poems of author a, N_a is their total and
V the training vocabulary.  Scoring joins each held-out poem's word counts
with the sparse (word, author) counts on word; authors a poem shares no word
with score through the second term alone.

Themes are Spark ML's LDA over counts of hashed theme words, so a poem's vector has
the same length however many words the corpus has.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators import analytics as an
from quire.operators import tokens as tk
from quire.operators.ranking import top_k, top_k_per_group
from quire.sources.storage import storage_root, write_version


def attribution_candidates(poems: DataFrame, authors: DataFrame, n_authors: int) -> DataFrame:
    """The ``n_authors`` authors with most distinct poems (ties by name)."""
    return top_k(an.author_productivity(poems, authors), [F.desc("poem_count"), F.asc("author_name")], n_authors).select(
        "author_name"
    )


def author_attribution(
    lines: DataFrame,
    poems: DataFrame,
    authors: DataFrame,
    n_authors: int = 12,
    min_tokens: int = 5,
    holdout_mod: int = 5,
    alpha: float = 1.0,
) -> DataFrame:
    """Predict the author of every held-out poem (poem_id % holdout_mod = 0)
    among the most prolific authors, training on the other poems."""
    cands = attribution_candidates(poems, authors, n_authors)
    labelled = an.poems_with_authors(poems.select("poem_id", "author_id"), authors).join(
        F.broadcast(cands), "author_name", "left_semi"
    )
    tf = tk.count_words(
        tk.words(lines, labelled, keep=("poem_id",)).filter(F.col("word") != ""), by=("poem_id", "word")
    ).withColumnRenamed("frequency", "tf")
    sizes = tf.groupBy("poem_id").agg(F.sum("tf").alias("n")).filter(F.col("n") >= min_tokens)
    # The counts feed training, the vocabulary and scoring: checkpoint them to
    # the shared folder so the token pipeline runs once.
    storage_root(lines.sparkSession)
    tf = tf.join(sizes.select("poem_id"), "poem_id", "left_semi").checkpoint()
    docs = labelled.join(sizes.select("poem_id"), "poem_id", "left_semi").select("poem_id", "author_name").checkpoint()
    is_test = (F.col("poem_id") % holdout_mod) == 0

    train_tf = tf.join(docs.filter(~is_test), "poem_id", "inner")
    counts = train_tf.groupBy("word", "author_name").agg(F.sum("tf").alias("n_aw")).checkpoint()
    vocab = counts.select("word").distinct()
    v_size = vocab.agg(F.count(F.lit(1))).scalar()
    totals = counts.groupBy("author_name").agg(F.sum("n_aw").alias("n_a"))
    train_docs = docs.filter(~is_test)
    n_docs = train_docs.agg(F.count(F.lit(1))).scalar()
    priors = train_docs.groupBy("author_name").agg(F.count(F.lit(1)).alias("_d")).select(
        "author_name", F.ln(F.col("_d") / n_docs).alias("log_prior")
    )
    per_author = totals.join(priors, "author_name", "inner").select(
        "author_name", "log_prior", F.ln(F.lit(alpha) / (F.col("n_a") + F.lit(alpha) * v_size)).alias("log_unseen")
    )
    gains = counts.select("word", "author_name", F.log1p(F.col("n_aw") / F.lit(alpha)).alias("gain"))
    test_tf = tf.join(docs.filter(is_test).select("poem_id"), "poem_id", "left_semi").join(vocab, "word", "left_semi")
    known = test_tf.groupBy("poem_id").agg(F.sum("tf").alias("n_known"))
    sparse = (
        test_tf.join(gains, "word", "inner")
        .groupBy("poem_id", "author_name")
        .agg(F.sum(F.col("tf") * F.col("gain")).alias("_gain"))
    )
    # Every held-out poem is scored against every candidate: the candidate
    # list is at most n_authors names, so it is expanded from literals.
    names = [r.author_name for r in per_author.select("author_name").collect()]
    grid = known.select("poem_id", "n_known", F.explode(F.array(*[F.lit(n) for n in names])).alias("author_name"))
    scored = (
        grid.join(sparse, ["poem_id", "author_name"], "left")
        .join(F.broadcast(per_author), "author_name", "inner")
        .withColumn(
            "score",
            F.col("log_prior") + F.col("n_known") * F.col("log_unseen") + F.coalesce("_gain", F.lit(0.0)),
        )
    )
    best = top_k_per_group(scored, ["poem_id"], [F.desc("score"), F.asc("author_name")], 1)
    fallback = priors.orderBy(F.desc("log_prior"), F.asc("author_name")).limit(1).select("author_name").scalar()
    test_docs = docs.filter(is_test).select("poem_id")
    out = test_docs.join(best.select("poem_id", "author_name"), "poem_id", "left")
    return out.select("poem_id", F.coalesce("author_name", fallback).alias("predicted_author"))


def attribution_accuracy(predictions: DataFrame, poems: DataFrame, authors: DataFrame) -> DataFrame:
    """Share of held-out poems whose predicted author is the known one."""
    truth = an.poems_with_authors(poems.select("poem_id", "author_id"), authors).select("poem_id", "author_name")
    joined = predictions.join(truth, "poem_id", "inner")
    return joined.agg(F.avg((F.col("predicted_author") == F.col("author_name")).cast("double")).alias("accuracy"))


def theme_topics(
    lines: DataFrame,
    poems: DataFrame,
    stop_words: DataFrame,
    topics: int = 8,
    slots: int = 1024,
    top_words: int = 10,
    max_iter: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Fit LDA on theme-word counts and return each poem's topic mix with the
    topic's top words: (poem_id, topic, weight, topic_words).

    Every theme word counts: for the fit, words are hashed to ``slots``.  A topic's top
    words are those that occur most in it, each word's occurrences in a poem shared out
    by the poem's mix."""
    # LDA makes one pass per iteration; start it from stored counts and vectors.
    words = tk.words_by_poem(lambda part: tk.theme_words(part, poems, stop_words), lines)
    tf = write_version(tk.count_words(words, by=("poem_id", "word")), "theme_counts")
    slot = F.pmod(F.xxhash64("word"), F.lit(slots)).cast("int")
    entries = tf.groupBy("poem_id", slot.alias("term")).agg(F.sum("frequency").cast("double").alias("frequency"))
    per_poem = entries.groupBy("poem_id").agg(F.array_sort(F.collect_list(F.struct("term", "frequency"))).alias("_entries"))
    docs = write_version(_sparse(per_poem.select("poem_id", array_to_vector(_spread("_entries", slots)).alias("_all"))), "theme_vectors")
    model = LDA(k=topics, maxIter=max_iter, seed=seed, optimizer="online").fit(docs)
    mix = model.transform(docs).select("poem_id", vector_to_array("topicDistribution").alias("mix"))
    mix = write_version(mix, "theme_mixes")

    shares = [F.sum(F.col("frequency") * F.get("mix", F.lit(t))).alias(str(t)) for t in range(topics)]
    per_word = tf.join(mix, "poem_id").groupBy("word").agg(*shares)
    shared = per_word.select("word", F.posexplode(F.array(*map(str, range(topics)))).alias("topic", "share"))
    best = top_k_per_group(shared, ["topic"], [F.desc("share"), F.asc("word")], top_words)
    words = best.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("position", "word"))).getField("word").alias("topic_words")
    )
    each = mix.select("poem_id", F.posexplode("mix").alias("topic", "weight"))
    return each.join(F.broadcast(words), "topic").select("poem_id", F.col("topic").cast("int").alias("topic"), "weight", "topic_words")


def _sparse(vectors: DataFrame) -> DataFrame:
    """(poem_id, features): the vectors ``_all`` in their shorter form.  LDA works through
    every stored slot of a vector, so zeros would cost as much as words."""
    return VectorAssembler(inputCols=["_all"], outputCol="features").transform(vectors).select("poem_id", "features")


def _spread(entries: str, slots: int) -> Column:
    """An array of ``slots`` numbers from sorted (term, frequency) entries, 0 between them."""
    terms = F.col(entries)["term"]
    ends = F.concat(F.array(F.lit(-1)), terms)  # the term before each
    zeros = F.zip_with(F.concat(terms, F.array(F.lit(slots))), ends, lambda term, last: F.array_repeat(F.lit(0.0), term - last - 1))
    values = F.concat(F.transform(F.col(entries)["frequency"], lambda f: F.array(f)), F.array(F.array().cast("array<double>")))
    return F.flatten(F.zip_with(zeros, values, lambda gap, value: F.concat(gap, value)))
