"""Running totals over a whole table, from the totals of its partitions.

A window without a partition key would sort the table in one task.  Here the
rows are range-partitioned by the wanted order, each task adds up its own rows,
and the totals of the partitions (one small row each) give every partition its
starting point.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.tables import stored


def _within_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ends = batch["_size"].cumsum() + total
        yield batch.assign(_part=part, _row=range(rows, rows + len(batch)), _before=ends - batch["_size"])
        rows, total = rows + len(batch), int(ends.iloc[-1]) if len(batch) else total


def running_totals(df: DataFrame, order: list[Column], size: str, name: str) -> DataFrame:
    """Add ``row_before`` (rows ahead of this one) and ``size_before`` (their
    total ``size``) in the given order, to a table of narrow columns.

    ``size`` is a non-null long column.  Rows that tie in ``order`` come in an
    arbitrary sequence.  An empty table stays empty.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    ranged = df.withColumns({"_size": F.col(size).cast("long")} | dict(zip(keys, order)))
    ranged = ranged.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    schema = T.StructType(ranged.schema.fields + [T.StructField(c, T.LongType()) for c in ("_part", "_row", "_before")])
    local = stored(ranged.mapInPandas(_within_partition, schema), name)

    parts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_size").alias("_total"))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"),
        F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_size_ahead"),
    )
    # One row for each partition of the sort, so the broadcast is bounded.
    return local.join(F.broadcast(starts), "_part").select(
        *df.columns,
        (F.col("_row") + F.col("_rows_ahead")).alias("row_before"),
        (F.col("_before") + F.col("_size_ahead")).alias("size_before"),
    )
