"""Author names that differ from a stored one by a single slip of the pen.

Two names are one slip apart when a letter is missing, added or changed, or two
neighbours are swapped.  In each case both give the same text once the right letter
is left out of one or both, so names meet in a plain join on their texts with one
letter left out.  No name is compared with all others, and a common first name or
ending brings nothing together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import fold_name


def _with_one_left_out(names: DataFrame) -> DataFrame:
    """(name, hash, left_out, letter): the hash of each name as it is (the others null)
    and with each of its letters left out, with the letter and its place."""

    def without(at):
        return F.struct(
            F.xxhash64(F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name")))).alias("hash"),
            at.alias("left_out"),
            F.substring("name", at, F.lit(1)).alias("letter"),
        )

    whole = F.struct(F.xxhash64("name").alias("hash"), F.lit(None).cast("int").alias("left_out"), F.lit(None).cast("string").alias("letter"))
    each = F.transform(F.sequence(F.lit(1), F.length("name")), without)
    return names.select("name", F.inline(F.concat(F.array(whole), each)))


def one_slip_apart(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known_name, slip) for the distinct non-empty texts of the column
    ``name`` in both tables.  ``slip`` tells what happened to the known name:
    'missing letter', 'extra letter', 'changed letter' or 'swapped letters'.
    """
    left = _with_one_left_out(names)
    right = _with_one_left_out(known).toDF("known_name", "hash", "known_left_out", "known_letter")
    moved = F.abs(F.col("left_out") - F.col("known_left_out"))
    swapped = (moved == 1) & (F.col("letter") == F.col("known_letter"))
    met = left.join(right, "hash").filter(
        (F.col("name") != F.col("known_name")) & (moved.isNull() | (moved == 0) | swapped)
    )
    # Letters that repeat give a pair several times; a changed letter explains it more simply than a swap.
    pairs = met.groupBy("name", "known_name").agg(F.min(moved).alias("moved"))
    longer = F.length("name") - F.length("known_name")
    # The exact distance also rules out texts that merely share a hash.
    return pairs.filter(F.levenshtein("name", "known_name") <= F.when(F.col("moved") == 1, 2).otherwise(1)).select(
        "name",
        "known_name",
        F.when(longer < 0, "missing letter")
        .when(longer > 0, "extra letter")
        .when(F.col("moved") == 0, "changed letter")
        .otherwise("swapped letters")
        .alias("slip"),
    )


def misspelt_author_names(author_catalog: DataFrame, archive_poems: DataFrame, authors: DataFrame) -> DataFrame:
    """Listed, archived and stored names that are one slip away from a stored author.

    Case and spacing are ignored, as for ``author_name_variants``.  One row for each
    name and stored author: both as folded names, the slip, how many catalog entries
    and archive poems carry the name, and whether an author is stored under it too.
    Two stored authors one slip apart give a row each way.  Null and blank names are
    left out.
    """

    def folded(table: DataFrame, origin: str) -> DataFrame:
        return table.select(fold_name("author_name").alias("name"), F.lit(origin).alias("origin")).filter(F.col("name") != "")

    written = folded(author_catalog, "listed").unionByName(folded(archive_poems, "archived")).unionByName(folded(authors, "stored"))
    uses = written.groupBy("name").agg(
        F.count_if(F.col("origin") == "listed").alias("listings"),
        F.count_if(F.col("origin") == "archived").alias("archive_poems"),
        F.bool_or(F.col("origin") == "stored").alias("stored"),
    )
    pairs = one_slip_apart(uses.select("name"), uses.filter("stored").select("name"))
    return pairs.join(uses, "name").select(
        F.col("name").alias("written_name"), F.col("known_name").alias("stored_name"), "slip", "listings", "archive_poems", "stored"
    )
