"""The lookup log: deduplication, body parsing and load outcomes.

A seq may be looked up several times (a failure, then a retry) and the log
may hold exact repeats.  Only the latest row of each seq (greatest
``fetched_at``) counts; rows equal in seq and fetched_at are copies.  Bodies
are parsed once as VARIANT, so every field's JSON type is known, and validity
is tested on the typed columns; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import fold_name

# Load outcomes, in the order the checks apply.
OUTCOMES = [
    "http_error",
    "not_json_array",
    "not_single_match",
    "missing_field",
    "bad_linecount",
    "unknown_author",
    "duplicate_title",
    "accepted",
]


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per seq: the latest row unchanged, plus ``attempts``, the number
    of distinct rows of that seq (exact repeats counted once).

    The window is partitioned by seq, which holds only a handful of rows, so
    the sort stays small in every task.
    """
    latest_first = Window.partitionBy("seq").orderBy(F.desc("fetched_at"))
    ranked = responses.select(
        "*",
        F.row_number().over(latest_first).alias("_rn"),
        F.dense_rank().over(latest_first).alias("_dr"),
    )
    ranked = ranked.withColumn("attempts", F.max("_dr").over(Window.partitionBy("seq")).cast("bigint"))
    return ranked.filter(F.col("_rn") == 1).select(
        "seq", "request_title", "status", "body", "fetched_at", "attempts"
    )


def _digits(c: Column) -> Column:
    return F.regexp_like(c, F.lit(r"^[0-9]+\z"))


INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
#: The largest JSON value that Spark holds as one VARIANT.
VARIANT_BYTES = 128 << 20
#: A record whose fields are values of their own, for one that is larger.
WHOLE_RECORDS = "array<struct<author variant, title variant, linecount variant, lines array<variant>>>"


def _text(value: Column) -> Column:
    """The value of a JSON string, null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def typed_fields(author: Column, title: Column, linecount: Column, lines: Column) -> Column:
    """One record with typed fields, from its JSON values.

    author and title are strings only when the JSON value has that type; otherwise they
    are null.  line_count is a JSON integer, or a string of ASCII digits, that fits an
    INT; linecount_present tells an absent or null linecount from one of another kind.
    """
    line_count = F.when(
        F.schema_of_variant(linecount).isin(INTEGER_TYPES), F.try_variant_get(linecount, "$", "int")
    ).when(_digits(_text(linecount)), _text(linecount).try_cast("int"))
    return F.struct(
        _text(author).alias("author"),
        _text(title).alias("title"),
        line_count.alias("line_count"),
        (linecount.isNotNull() & ~F.is_variant_null(linecount)).alias("linecount_present"),
        lines.alias("lines"),
    )


def record_fields(record: Column) -> Column:
    """Typed fields of a record given as one VARIANT; lines are null unless an array."""
    author, title, linecount, lines = (
        F.variant_get(record, f"$.{name}", "variant") for name in ("author", "title", "linecount", "lines")
    )
    texts = F.when(F.schema_of_variant(lines).startswith("ARRAY"), F.try_variant_get(lines, "$", "array<string>"))
    return typed_fields(author, title, linecount, texts)


def large_record_fields(record: Column) -> Column:
    """The same fields of a record of ``WHOLE_RECORDS``."""
    texts = F.transform(record["lines"], lambda line: F.try_variant_get(line, "$", "string"))
    return typed_fields(record["author"], record["title"], record["linecount"], texts)


def body_records(fields: Callable[[Column], Column], large_fields: Callable[[Column], Column]) -> Column:
    """The records of a body, or null unless it is a JSON array.

    Each record is parsed as a VARIANT.  One that is too large for that is parsed field by
    field, so that its size is bounded by what a string can hold."""
    records = F.from_json("body", "array<variant>")
    large = F.transform(F.from_json("body", WHOLE_RECORDS), large_fields)
    return F.when(records.isNotNull(), F.transform(records, fields)).when(
        (F.octet_length("body") > VARIANT_BYTES) & F.ltrim("body").startswith("["), large
    )


def decoded(latest: DataFrame) -> DataFrame:
    """Latest rows with ``records``, the decoded records of the body (null unless it is
    valid JSON holding an array), and ``n_records``, how many there are."""
    with_records = latest.select("*", body_records(record_fields, large_record_fields).alias("records"))
    return with_records.withColumn("n_records", F.when(F.col("records").isNotNull(), F.size("records")))


def parse_poem_responses(responses: DataFrame) -> DataFrame:
    """One row per element of each latest status-200 JSON-array body."""
    d = decoded(dedupe_responses(responses)).filter((F.col("status") == 200) & F.col("n_records").isNotNull())
    ex = d.select("seq", F.posexplode("records").alias("pos", "r"))
    return ex.select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.author").alias("author"),
        F.col("r.title").alias("title"),
        F.col("r.line_count").alias("line_count"),
        F.col("r.lines").alias("lines"),
    )


def known_author_names(author_catalog: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct stored and listed author names."""
    listed = author_catalog.select("author_name").where(F.col("author_name").isNotNull())
    return authors.select("author_name").unionByName(listed).distinct()


def stored_titles(poems: DataFrame) -> DataFrame:
    """Distinct stored poem_title and source_title values."""
    a = poems.select(F.col("poem_title").alias("title"))
    b = poems.select(F.col("source_title").alias("title")).where(F.col("title").isNotNull())
    return a.unionByName(b).distinct()


def reply_checks(replies: DataFrame, author_catalog: DataFrame, authors: DataFrame) -> DataFrame:
    """The checks that depend on one reply alone, for every row given:
    seq, fetched_at, request_title, outcome (null when the reply passes and
    only title precedence is left to decide), author, title, line_count, lines.
    """
    d = decoded(replies)
    rec = F.get(F.col("records"), 0)
    base = d.select(
        "seq",
        "fetched_at",
        "request_title",
        "status",
        "n_records",
        rec.getField("author").alias("author"),
        rec.getField("title").alias("title"),
        rec.getField("line_count").alias("line_count"),
        rec.getField("linecount_present").alias("linecount_present"),
        rec.getField("lines").alias("lines"),
    )
    early = (
        F.when(F.col("status") != 200, "http_error")
        .when(F.col("n_records").isNull(), "not_json_array")
        .when(F.col("n_records") != 1, "not_single_match")
        .when(
            F.col("author").isNull()
            | F.col("title").isNull()
            | ~F.col("linecount_present")
            | F.col("lines").isNull(),
            "missing_field",
        )
        .when(F.col("line_count").isNull(), "bad_linecount")
    )
    return check_authors(base.withColumn("outcome", early), author_catalog, authors).select(
        "seq", "fetched_at", "request_title", "outcome", "author", "title", "line_count", "lines"
    )


def check_authors(checked: DataFrame, author_catalog: DataFrame, authors: DataFrame) -> DataFrame:
    """Judge the author of every reply that no earlier check rejects.  Replies
    once rejected for their author are judged again, by the names known now."""
    known = known_author_names(author_catalog, authors).select(
        F.col("author_name").alias("author"), F.lit(True).alias("_known")
    )
    undecided = F.col("outcome").isNull() | (F.col("outcome") == "unknown_author")
    outcome = F.when(~undecided, F.col("outcome")).when(F.col("_known").isNull(), "unknown_author")
    return checked.join(known, "author", "left").withColumn("outcome", outcome).drop("_known")


def classify(responses: DataFrame, author_catalog: DataFrame, authors: DataFrame, poems: DataFrame) -> DataFrame:
    """Every looked-up seq with its outcome and decoded record.

    Columns: seq, request_title, outcome, author, title, line_count, lines.
    """
    staged = reply_checks(dedupe_responses(responses), author_catalog, authors)
    return settle_titles(staged, poems).select("seq", "request_title", "outcome", "author", "title", "line_count", "lines")


def settle_titles(staged: DataFrame, poems: DataFrame) -> DataFrame:
    """Decide the replies that passed every other check, one reply for each seq.

    Among those whose title is not stored, the smallest seq of each title is
    accepted.  That is one aggregate per title (partial aggregation absorbs a
    very common title) joined back, instead of a window that would put a whole
    title in one task.
    """
    # Titles of candidates and stored titles, one row per title.
    candidates = staged.filter(F.col("outcome").isNull()).select("title", "seq", F.lit(False).alias("_stored"))
    stored = stored_titles(poems).select("title", F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("_stored"))
    per_title = candidates.unionByName(stored).groupBy("title").agg(
        F.max("_stored").alias("_taken"), F.min("seq").alias("_first_seq")
    )
    return staged.join(per_title, "title", "left").withColumn(
        "outcome",
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col("_taken") | (F.col("seq") != F.col("_first_seq")), "duplicate_title")
        .otherwise("accepted"),
    ).drop("_taken", "_first_seq")


def classify_responses(responses: DataFrame, author_catalog: DataFrame, authors: DataFrame, poems: DataFrame) -> DataFrame:
    return classify(responses, author_catalog, authors, poems).select("seq", "request_title", "outcome")


def multi_match_titles(responses: DataFrame) -> DataFrame:
    """Latest status-200 lookups whose body is an array of several records."""
    d = decoded(dedupe_responses(responses)).filter((F.col("status") == 200) & (F.col("n_records") >= 2))
    authors = F.array_sort(
        F.array_distinct(F.filter(F.transform("records", lambda r: r.getField("author")), lambda a: a.isNotNull()))
    )
    return d.select("seq", "request_title", F.col("n_records").cast("int").alias("matches"), authors.alias("authors"))


def unknown_authors(responses: DataFrame, author_catalog: DataFrame, authors: DataFrame) -> DataFrame:
    """Record authors that match no known name exactly, counted, with whether
    a case or spacing variant of a known name would match."""
    d = decoded(dedupe_responses(responses)).filter((F.col("status") == 200) & (F.col("n_records") == 1))
    recs = d.select(F.get(F.col("records"), 0).getField("author").alias("author")).where(F.col("author").isNotNull())
    known = known_author_names(author_catalog, authors)
    unknown = recs.join(known.withColumnRenamed("author_name", "author"), "author", "left_anti")
    counted = unknown.groupBy("author").agg(F.count(F.lit(1)).alias("records"))
    folded_known = known.select(fold_name("author_name").alias("_folded")).distinct().withColumn("_hit", F.lit(True))
    out = counted.join(folded_known, fold_name("author") == F.col("_folded"), "left")
    return out.select("author", "records", F.coalesce("_hit", F.lit(False)).alias("folded_match"))
