"""Read the corpus tables with declared schemas.

A corpus folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files), or is a version that lists the layers of its
tables (``quire.sources.layers``).  Reads are lazy: Catalyst prunes columns
and pushes filters into each scan, so a query touching two columns of
``poem_lines`` reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quire.sources.layers import Layer, read_dataset, read_layers, read_manifest, table_path


@dataclass
class Corpus:
    """Lazy handles on every table of one corpus folder."""

    spark: SparkSession
    root: str

    @cached_property
    def _manifest(self) -> dict[str, list[Layer]]:
        return read_manifest(self.spark, self.root)

    def layers(self, name: str) -> list[Layer]:
        return self._manifest.get(name) or [Layer(table_path(self.root, name))]

    def table(self, name: str) -> DataFrame:
        """One table with its declared schema (no inference)."""
        return read_layers(self.spark, name, self.layers(name))

    def report(self, name: str) -> DataFrame | None:
        """What a job stored beside the tables of a version, with the schema it was
        written with; None where the version has no such dataset."""
        return read_dataset(self.spark, self.layers(name)[0].rows)

    @property
    def authors(self) -> DataFrame:
        return self.table("authors")

    @property
    def poems(self) -> DataFrame:
        return self.table("poems")

    @property
    def lines(self) -> DataFrame:
        return self.table("poem_lines")

    @property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @property
    def author_catalog(self) -> DataFrame:
        return self.table("author_catalog")

    @property
    def title_catalog(self) -> DataFrame:
        return self.table("title_catalog")

    @property
    def responses(self) -> DataFrame:
        return self.table("responses")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table of a folder."""
    return Corpus(spark, root).table(name)


def open_corpus(spark: SparkSession, root: str) -> Corpus:
    # A reply may name a field twice; it is valid JSON all the same.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return Corpus(spark, root)
