"""Hand-worked cases for the title and line cleaners and the title checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions.text import clean_line, clean_title, length_category

TITLE_CASES = [
    ("'Twould ease -- a Butterfly --", "Twould ease -- a Butterfly "),
    ('  12.  The   "Quiet" Field!  ', "The Quiet Field"),
    ("Harbour Song, (a fragment)", "Harbour Song (a fragment)"),
    ("Harbour Song - (II)", "Harbour Song (II)"),
    ("Harbour(II)", "Harbour (II)"),
    ("(Untitled)", " (Untitled)"),
    ("Ode (to (a) Lark)", "Ode (to (a) Lark"),
    ("Ode (draft).", "Ode (draft"),
    ("Café", "Caf"),
    ("“Rain”", "“Rain”"),
    ("1. 2. Steps", "2. Steps"),
    ("3.14 Pies", "14 Pies"),
    ("1914", "1914"),
    ("1914.", ""),
    ("'7. Bells'", "7. Bells"),
    ("***", ""),
    ("Why ?", "Why "),
    ("A \tB", "A B"),
    ('" Dusk "', " Dusk "),
    ("٣. Moon", "Moon"),
    ("Tail ", "Tail"),
    ("Edge - ", "Edge"),
]

LINE_CASES = [
    ('  "Come in," they said.  ', "Come in, they said"),
    ("-- and so --", "and so"),
    ("'Tis morning", "Tis morning"),
    ("", ""),
    ("* * *", ""),
    ("été", "t"),
    ("a  b", "a  b"),
    ("夜", ""),
    ("(1819)", "1819"),
    ("O!", "O"),
    ("x\ny", "x\ny"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_title_cleaner_cases(spark):
    got = _apply(spark, clean_title, [c[0] for c in TITLE_CASES])
    assert got == [c[1] for c in TITLE_CASES]


def test_line_cleaner_cases(spark):
    got = _apply(spark, clean_line, [c[0] for c in LINE_CASES])
    assert got == [c[1] for c in LINE_CASES]


def test_line_cleaner_is_idempotent(spark):
    once = _apply(spark, clean_line, [c[0] for c in LINE_CASES])
    twice = _apply(spark, clean_line, once)
    assert once == twice


def test_line_cleaner_null_and_long_runs(spark):
    # A long run of hyphens must not make the regular expression backtrack.
    long_line = "a" + "-" * 30000 + "b" + "-" * 30000
    assert _apply(spark, clean_line, [None, long_line]) == [None, "a" + "-" * 30000 + "b"]
    assert _apply(spark, clean_title, ["x" + "-" * 30000 + "!" * 10]) == ["x"]


def test_length_category_edges(spark):
    counts = [0, 4, 5, 14, 15, 30, 31, 50, 51, None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "i int, c int")
    got = [r.b for r in df.select("i", length_category("c").alias("b")).orderBy("i").collect()]
    assert got == [
        "Very Short (1-4 lines)", "Very Short (1-4 lines)",
        "Short (5-14 lines)", "Short (5-14 lines)",
        "Medium (15-30 lines)", "Medium (15-30 lines)",
        "Long (31-50 lines)", "Long (31-50 lines)",
        "Very Long (50+ lines)", "Very Long (50+ lines)",
    ]


def _poems(spark, titles):
    rows = [(i + 1, 1, t, 3, None) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "poem_id long, author_id long, poem_title string, line_count int, source_title string")
