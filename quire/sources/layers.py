"""Tables made of layers, so that versions of a corpus share their files.

A layer holds the rows that one change wrote and the ids of the older rows that it
took out or replaced.  A table is all layers on top of each other: a row counts unless
a later layer removes its id.  A new version lists the layers of the one before and
adds its own, so a small change writes a few rows whatever the table's size.

The list is the small dataset ``layers`` of a version's folder.  A folder without one
holds each table as a single dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import is_clean
from quire.schemas import ROW_IDS, TABLES

MANIFEST = "layers"
MANIFEST_SCHEMA = "table_name string, place int, rows string, removed string, cleaned boolean, cleaner boolean"


@dataclass(frozen=True)
class Layer:
    """Where a layer's rows and removed ids lie, and whether its lines went through
    the line cleaner.

    A ``cleaner`` layer replaces just those older lines that the line cleaner changes, so
    their text tells them apart and nothing has to look up their ids."""

    rows: str
    removed: str | None = None
    cleaned: bool = False
    cleaner: bool = False


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A dataset that need not be there: None where the path does not exist."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_manifest(spark: SparkSession, root: str) -> dict[str, list[Layer]]:
    """The layers of each table that the folder lists; none where it has no list."""
    entries = read_dataset(spark, table_path(root, MANIFEST), MANIFEST_SCHEMA)
    tables: dict[str, list[Layer]] = {}
    for e in entries.orderBy("place").collect() if entries is not None else []:  # a few for each table
        tables.setdefault(e.table_name, []).append(Layer(e.rows, e.removed, e.cleaned, bool(e.cleaner)))
    return tables


def write_manifest(spark: SparkSession, root: str, tables: dict[str, list[Layer]]) -> None:
    entries = [(name, i, x.rows, x.removed, x.cleaned, x.cleaner) for name, layers in tables.items() for i, x in enumerate(layers)]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(table_path(root, MANIFEST))


def _removed_ids(spark: SparkSession, name: str, layers: Sequence[Layer]) -> DataFrame | None:
    """(id, _at): the ids that each layer removes, with the layer's place."""
    parts = [
        spark.read.schema(f"{ROW_IDS[name]} long").parquet(x.removed).withColumn("_at", F.lit(i))
        for i, x in enumerate(layers)
        if x.removed and not x.cleaner
    ]
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_layers(spark: SparkSession, name: str, layers: Sequence[Layer], only: Sequence[Layer] | None = None) -> DataFrame:
    """The rows that count, of all layers or of those in ``only``."""
    wanted = layers if only is None else only
    # Layers between two removals have the same removals ahead of them and are read together.
    groups: dict[tuple[int, bool], list[str]] = {}
    for i, layer in enumerate(layers):
        if layer in wanted:
            later = range(i + 1, len(layers))
            ahead = next((j for j in later if layers[j].removed and not layers[j].cleaner), len(layers))
            replaced = any(layers[j].cleaner for j in later)
            groups.setdefault((ahead, replaced), []).append(layer.rows)

    def rows(paths: list[str], replaced: bool = False) -> DataFrame:
        found = spark.read.schema(TABLES[name]).parquet(*paths)
        return found.filter(is_clean("line_content")) if replaced else found

    newest = [rows(groups.pop(key), key[1]) for key in list(groups) if key[0] == len(layers)]
    if groups:
        older = reduce(DataFrame.unionByName, [rows(paths, replaced).withColumn("_from", F.lit(ahead)) for (ahead, replaced), paths in groups.items()])
        key = ROW_IDS[name]
        gone = _removed_ids(spark, name, layers).withColumnRenamed(key, "_gone")
        hit = (older[key] == gone["_gone"]) & (gone["_at"] >= older["_from"])
        newest.append(older.join(gone, hit, "left_anti").drop("_from"))
    return reduce(DataFrame.unionByName, newest) if newest else rows([x.rows for x in layers]).limit(0)


def replaced_rows(spark: SparkSession, name: str, old: Sequence[Layer], new: Sequence[Layer]) -> DataFrame:
    """The rows of the table ``old`` that the later layers of ``new`` take out or replace."""
    later, rows, key = new[len(old) :], read_layers(spark, name, old), ROW_IDS[name]
    gone, replaced = _removed_ids(spark, name, later), F.lit(False)
    if gone is not None:
        replaced |= F.col(key).isin(gone.select(key))
    if any(x.cleaner for x in later):
        replaced |= ~F.coalesce(is_clean("line_content"), F.lit(False))
    return rows.filter(replaced)


def layer_changes(spark: SparkSession, name: str, old: Sequence[Layer], new: Sequence[Layer]) -> DataFrame | None:
    """(row_id, change) for every row ``added``, ``changed`` or ``removed`` since ``old``,
    from the layers that came later alone; None if ``new`` does not build on ``old``.

    A row that was in the old table is first removed, then perhaps written again.  A row
    that came and went in between is no change."""
    if [(x.rows, x.removed) for x in new[: len(old)]] != [(x.rows, x.removed) for x in old]:
        return None
    later, key = new[len(old) :], ROW_IDS[name]
    # Within one layer the removals come before the rows.
    events = [
        spark.read.schema(f"{key} long").parquet(path).select(F.col(key).alias("row_id"), F.lit(2 * i + side).alias("at"))
        for i, x in enumerate(later)
        for side, path in enumerate((x.removed, x.rows))
        if path
    ]
    if not events:
        return spark.createDataFrame([], "row_id long, change string")
    seen = reduce(DataFrame.unionByName, events).groupBy("row_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before, after = F.col("first") % 2 == 0, F.col("last") % 2 == 1
    change = F.when(before & after, "changed").when(before, "removed").when(after, "added")
    return seen.select("row_id", change.alias("change")).filter("change IS NOT NULL")
