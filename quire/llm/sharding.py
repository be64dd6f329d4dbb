"""Contiguous shards of equal size.

The rows keep their order; global prefix sums of their sizes say how much lies
before each row, and the line of all bytes is cut at equal targets.  A row
belongs to the shard in which its middle falls, so a shard misses its target by
one row's size at most, and neighbouring rows stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.totals import running_totals


def shard_by_size(rows: DataFrame, size: str, shards: int, order: list[Column]) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its
    shard, from 0 without gaps).

    ``rows`` holds narrow columns: an id, the size and what else the caller
    needs.  Rows larger than a whole target get a shard to themselves, and some
    shards may then stay empty; rows of size zero follow their neighbours.  An
    empty table gives an empty result.  Repeated rows are placed one by one.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    placed = running_totals(rows, order, size, "sharding")
    total = F.greatest(placed.agg(F.sum(size).cast("long")).scalar(), F.lit(1))
    middle = F.col("size_before").cast("double") + F.col(size) / 2
    placed = placed.withColumn(
        "shard", F.least(F.floor(middle / total * shards), F.lit(shards - 1)).cast("int")
    )
    # One row for each shard.
    first = placed.groupBy("shard").agg(F.min("row_before").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("row_before") - F.col("_first")).alias("slot")
    )
