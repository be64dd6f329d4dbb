"""Ordering helpers that keep ranks deterministic.

Ties are broken by the group key in code-point order, so a top-k never
depends on partitioning.  Global positions are only computed after a limit or
over results whose size is fixed by a vocabulary, never over a table that
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top ``k`` and only those rows reach the final sort.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_small(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Positions over a result bounded by a fixed vocabulary (a few rows)."""
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with 1-based positions.

    A ``row_number() <= k`` filter plans as WindowGroupLimit: each task trims
    every group to ``k`` rows before the shuffle, so a group with many rows
    never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(position, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(position) <= k)
