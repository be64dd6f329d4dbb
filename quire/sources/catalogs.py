"""The poem service's author and title catalogs.

The stored catalogs are tables (``author_catalog``, ``title_catalog``); the
service serves them as JSON objects holding one list, which
``read_listing_json`` turns into the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import is_blank
from quire.operators.merge import catalog_names
from quire.schemas import AUTHOR_LISTING, TITLE_LISTING


def read_author_catalog(author_catalog: DataFrame) -> DataFrame:
    """Distinct exact author names with their first position and listings."""
    return catalog_names(author_catalog).select("author_name", "first_seq", "listings")


def read_title_catalog(title_catalog: DataFrame) -> DataFrame:
    """Every listing in load order, flagging blank titles and repeats.

    ``repeat_of`` comes from one aggregate per title joined back; the join,
    unlike a window over the title, lets AQE split a title listed very often.
    """
    flagged = title_catalog.select("seq", "title", is_blank("title").alias("is_blank"))
    first = (
        flagged.where(~F.col("is_blank"))
        .groupBy("title")
        .agg(F.min("seq").alias("_first"))
    )
    joined = flagged.join(first, "title", "left")
    repeat_of = F.when(~F.col("is_blank") & (F.col("_first") < F.col("seq")), F.col("_first"))
    return joined.select("seq", "title", "is_blank", repeat_of.alias("repeat_of"))


def read_listing_json(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read catalog JSON files (``{"authors": [...]}`` or ``{"titles": [...]}``)
    into catalog rows numbered from 1 in listing order.

    Each file is one listing; position within it is kept with ``posexplode``.
    """
    if kind == "authors":
        schema, field, key, value = AUTHOR_LISTING, "authors", "entry_seq", "author_name"
    elif kind == "titles":
        schema, field, key, value = TITLE_LISTING, "titles", "seq", "title"
    else:
        raise ValueError("kind is 'authors' or 'titles'")
    raw = spark.read.schema(schema).json(path, multiLine=True)
    ex = raw.select(F.posexplode(field).alias("pos", value))
    return ex.select((F.col("pos") + 1).cast("bigint").alias(key), value)
