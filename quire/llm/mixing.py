"""Mix sources to target weights.

Each source should give a share of the mix in proportion to its weight, but no
source may be read more often than ``max_epochs`` times.  Shares work like
water filling vessels of limited height: the level rises for all sources at
once, a source that reaches its cap stops, and what it cannot take goes to the
others by weight.

A source whose target is 2.4 times its size is read twice as a whole, and a
seeded sample of its documents makes up the remaining 0.4.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored, whole_text
from quire.llm.totals import running_totals

#: Up to this gap, all sums of the rows left are tried.
SUMS = 1 << 16


def water_fill(sources: DataFrame, size: str, weight: str, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources: shares of their total size by
    ``weight``, none above ``max_epochs`` times the source's size.

    Sources reach their caps in the order of cap by weight.  With the first k
    of them capped, the others stand at (total - their caps) / (weights left);
    the final level is the highest of these.  One row for each source is
    sorted; no documents are.
    """
    cap = F.col(size) * F.lit(float(max_epochs))
    ahead = Window.orderBy((cap / F.col(weight)), weight).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    total = F.sum(F.col(size).cast("double")).over(every)
    leveled = sources.withColumn(
        "_level",
        (total - F.coalesce(F.sum(cap).over(ahead), F.lit(0.0)))
        / (F.sum(F.col(weight).cast("double")).over(every) - F.coalesce(F.sum(weight).over(ahead), F.lit(0.0))),
    )
    return leveled.withColumn("target", F.least(cap, F.max("_level").over(every) * F.col(weight))).drop("_level")


def closest_rows(sizes: list[int], gap: int) -> list[int]:
    """Indexes of rows whose sizes add up to about ``gap``: in order while it is
    large, then those with the sum closest to what is left, which may exceed it."""
    taken = []
    for i, size in enumerate(sizes):
        if gap > SUMS and size <= gap:
            taken.append(i)
            gap -= size
    left = sorted(set(range(len(sizes))) - set(taken))
    if gap > SUMS:  # every row left is larger
        left = sorted(left, key=lambda i: sizes[i])[:1]
    # Bit n of ``sums`` tells whether some rows add up to n; ``last`` has the last of them.
    sums, last, every = 1, {}, (1 << 2 * gap) - 1
    for i in left:
        if sums >> gap & 1:
            break
        new = (sums << sizes[i]) & every & ~sums
        sums |= new
        while new:
            bit = new & -new
            last[bit.bit_length() - 1] = i
            new ^= bit
    at = min([0, *last], key=lambda n: (abs(gap - n), n))
    while at:
        taken.append(last[at])
        at -= sizes[last[at]]
    return taken


def mix_sources(
    rows: DataFrame, sources: DataFrame, keys: list[str], source: str, size: str, max_epochs: int, seed: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats`` to rows of narrow columns.

    ``sources`` has one row for each source, with ``weight``; null is a source
    like any other.  ``keys`` identify a row for the seeded order; rows that are
    equal in them may get different repeats.  Rows of size zero and rows of
    sources without a weight get 0 repeats.  Of the rest, ``floor(target / size
    of the source)`` whole passes are taken.  The fraction left over is filled
    in a seeded order, without the rows larger than it, until about the
    size of the largest is missing.  Of the other rows, those that together come closest to the
    remaining gap close it.
    """
    sizes = rows.groupBy(source).agg(F.sum(size).cast("long").alias("source_size"))
    known = sources.select(F.col(source).alias("_source"), F.col("weight").alias("_weight")).filter("_weight > 0")
    filled = water_fill(
        sizes.join(known, F.col(source).eqNullSafe(F.col("_source"))), "source_size", "_weight", max_epochs
    )
    epochs = F.least(F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(float(max_epochs)))
    plan = stored(
        filled.withColumn("_whole", F.floor(epochs + F.lit(1e-9))).select(
            "_source",
            F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())).alias("_rank"),
            "source_size",
            "target",
            "_whole",
            F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0)).alias("_rest"),
        ),
        "mix-plan",
    )
    planned = rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_fits", F.when(F.col(size) <= F.col("_rest"), F.col(size)).otherwise(0)
    )
    dealt = running_totals(
        planned.drop("_source"), [F.col("_rank"), F.xxhash64(F.lit(seed), *keys), *map(F.col, keys)], "_fits", "mix-order"
    )
    # The running totals go by source, so each starts where the ones before it end.
    # Room for the largest row stays open, so that there is a choice of rows to close it.
    dealt = dealt.join(dealt.groupBy("_rank").agg(F.min("size_before").alias("_start"), F.max("_fits").alias("_most")), "_rank")
    end = F.col("size_before") - F.col("_start") + F.col("_fits")
    dealt = dealt.withColumn("_sampled", (end <= F.col("_rest") - F.col("_most")) & (F.col("_fits") > 0))

    # Other rows close the gap that the sample leaves.  Of equal sizes, no more are needed than fill it twice.
    taken = dealt.groupBy("_rank").agg(F.coalesce(F.sum(F.when(F.col("_sampled"), F.col(size))), F.lit(0)).alias("_got"))
    alike = Window.partitionBy("_rank", size).orderBy("row_before")
    others = (
        dealt.filter(~F.col("_sampled") & (F.col(size) > 0))
        .join(taken, "_rank")
        .withColumn("gap", F.round(F.col("_rest") - F.col("_got")).cast("long"))
        .withColumn("_nth", F.row_number().over(alike))
        .filter(F.col("_nth") * F.col(size) < 2 * F.col("gap"))
        .select("_rank", "row_before", F.col(size).alias("size"), "gap")
    )

    def close(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row_before")
        return group.iloc[closest_rows(group["size"].tolist(), int(group["gap"].iloc[0]))][["row_before"]]

    closing = others.groupBy("_rank").applyInPandas(close, "row_before long").withColumn("_closing", F.lit(True))
    extra = F.col("_sampled") | F.coalesce("_closing", F.lit(False))
    return dealt.join(closing, "row_before", "left").select(
        *rows.columns,
        "source_size",
        "target",
        F.when(F.col(size) > 0, F.col("_whole") + extra.cast("long"))
        .otherwise(0)
        .cast("long")
        .alias("repeats"),
    )


def mix_documents(
    docs: DataFrame,
    sources: DataFrame,
    size: Column,
    max_epochs: int,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 11,
) -> DataFrame:
    """The mix itself: every document as often as the mix repeats it, with all its
    columns.  Rows that repeat both id and text get the same number of repeats."""
    key = F.xxhash64(whole_text(text))
    rows = docs.select(F.col(doc_id).alias("id"), key.alias("key"), F.col(source).alias("source"), size.alias("size"))
    named = sources.select(F.col(source).alias("source"), "weight")
    mixed = mix_sources(rows, named, ["id", "key"], "source", "size", max_epochs, seed)
    repeats = stored(mixed.groupBy("id", "key").agg(F.min("repeats").alias("repeats")).filter("repeats > 0"), "mix-repeats")
    texts = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("_id"), key.alias("_key"))
    taken = texts.join(repeats, texts["_id"].eqNullSafe(repeats["id"]) & (texts["_key"] == repeats["key"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
