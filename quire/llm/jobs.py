"""Jobs over a folder of text tables: (spark, folder) -> DataFrame.

Each applies one operator with production parameters to the whole ``documents``
table and returns a row for each document, with digests of what the operator
made instead of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm import bpe, exact, mixing, passages, repeats, resampling, sharding, simhash, toxicity, word_bpe
from quire.llm import order_minhash as omh
from quire.llm.tables import read_documents, read_labels, whole_text

#: A word is what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 40
MAX_EPOCHS = 3


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the importance resampling draws: doc_id, log_weight, sort_key, drawn."""
    labels = read_labels(spark, folder)
    weights = resampling.resampling_weights(read_documents(spark, folder), labels)
    return resampling.resample(weights, resampling.target_size(weights, labels)).drop("text_key")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_weights(docs: DataFrame) -> DataFrame:
    """The sources by code point, null last, with weights 5, 2, 1 in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), place % 3)
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source takes."""
    docs = read_documents(spark, folder)
    rows = docs.select("doc_id", "source", word_count().alias("size"))
    mixed = mixing.mix_sources(rows, source_weights(docs), ["doc_id"], "source", "size", MAX_EPOCHS, seed=11)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the row of its group of equal texts that stays."""
    return exact.exact_duplicates(read_documents(spark, folder))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles link at 2 or fewer bits."""
    return simhash.near_duplicates(read_documents(spark, folder), shingle_words=3, radius=2)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_pair_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    encoded = bpe.encode_and_decode(docs, rank_file or default_ranks())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_word_tokenizer() -> str:
    """The file of the tokenizer with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_pair_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids, with word ends, and of what they decode to."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    encoded = word_bpe.encode_words(docs, tokenizer_file or default_word_tokenizer())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, in shards of near equal bytes."""
    rows = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(whole_text()) + 16).cast("long").alias("size"),
        F.crc32(whole_text()).alias("text_crc32"),
    )
    placed = sharding.shard_by_size(rows, "size", SHARDS, [F.col("doc_id"), F.col("text_crc32")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, with a quarter of the labels held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_labels(spark, folder).filter(~held_out)
    scores = toxicity.toxicity_scores(read_documents(spark, folder), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def with_next_text(docs: DataFrame, pieces: int) -> DataFrame:
    """(piece, ghost, doc_id, text_key, text, next_text): each text with that of the
    next document by id; the first follows the last.

    The ids are cut into ``pieces`` ranges of equal row counts, one window each.
    The first row of a range is also put, as a ghost, at the end of the range
    before, so every row finds its successor there.  Ghosts stay in the result for
    later windows over (piece) ordered by (ghost, doc_id, text_key).
    """
    cuts = docs.approxQuantile("doc_id", [i / pieces for i in range(1, pieces)], 0.1 / pieces)
    piece = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut <= F.col("doc_id")))
    rows = docs.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("text_key"), piece.alias("piece"))
    firsts = rows.groupBy("piece").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    before = F.coalesce(F.lag("piece").over(Window.orderBy("piece")), F.max("piece").over(Window.partitionBy()))
    ghosts = firsts.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), before.alias("_before"))
    at_start = rows["doc_id"].eqNullSafe(ghosts["_id"]) & (rows["text_key"] == ghosts["_key"])
    own, ghost = (F.struct(c.alias("piece"), F.lit(g).alias("ghost")) for c, g in ((F.col("piece"), 0), (F.col("_before"), 1)))
    placed = (
        rows.join(F.broadcast(ghosts), at_start, "left")  # one row for each piece
        .withColumn("place", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, ghost))))
        .select("place.*", "doc_id", "text_key", "text")
    )
    return placed.withColumn("next_text", following("text"))


def following(column: str) -> Column:
    """The value of the next row in its piece."""
    return F.lead(column).over(Window.partitionBy("piece").orderBy("ghost", "doc_id", "text_key"))


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to that of a half rewritten text
    and to that of the next document.

    The rewritten text has its second half replaced by the start of the next document.
    """
    pieces = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - half), F.substring("next_text", F.lit(1), half))
    marked = with_next_text(read_documents(spark, folder), pieces).select(
        "piece",
        "ghost",
        "doc_id",
        "text_key",
        chars.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        omh.order_minhash(F.col("text")).alias("own"),
        omh.order_minhash(edited).alias("other"),
    )
    return (
        marked.withColumn("next", following("own"))
        .filter("ghost = 0")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            omh.fingerprint_text(F.col("own")).alias("fingerprint"),
            omh.fingerprint_text(F.col("other")).alias("edited_fingerprint"),
            omh.likeness(F.col("own"), F.col("other")).alias("near_edited"),
            omh.likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cleaned = repeats.remove_repeats(read_documents(spark, folder), 200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, small changes allowed."""
    return passages.shared_passages(read_documents(spark, folder))
