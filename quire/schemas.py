"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: sources are read with these schemas.  JSON bodies are parsed
as VARIANT, because their fields may have any type.
"""

from pyspark.sql import types as T

AUTHOR_CATALOG = T.StructType(
    [
        T.StructField("entry_seq", T.LongType()),
        T.StructField("author_name", T.StringType()),
    ]
)

TITLE_CATALOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("request_title", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

AUTHORS = T.StructType(
    [
        T.StructField("author_id", T.LongType()),
        T.StructField("author_name", T.StringType()),
    ]
)

POEMS = T.StructType(
    [
        T.StructField("poem_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("poem_title", T.StringType()),
        T.StructField("line_count", T.IntegerType()),
        T.StructField("source_title", T.StringType()),
    ]
)

POEM_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("poem_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line_content", T.StringType()),
    ]
)

ARCHIVE_POEMS = T.StructType(
    [
        T.StructField("poem_id", T.LongType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("poem_title", T.StringType()),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

# The author and title catalogs as the poem service serves them.
AUTHOR_LISTING = T.StructType([T.StructField("authors", T.ArrayType(T.StringType()))])
TITLE_LISTING = T.StructType([T.StructField("titles", T.ArrayType(T.StringType()))])

TABLES = {
    "author_catalog": AUTHOR_CATALOG,
    "title_catalog": TITLE_CATALOG,
    "responses": RESPONSES,
    "authors": AUTHORS,
    "poems": POEMS,
    "poem_lines": POEM_LINES,
    "stop_words": STOP_WORDS,
    "archive_poems": ARCHIVE_POEMS,
    "archive_lines": POEM_LINES,
    "recheck_responses": RESPONSES,
}

#: The column that tells the rows of a stored table apart.
ROW_IDS = {"authors": "author_id", "poems": "poem_id", "poem_lines": "line_id"}
