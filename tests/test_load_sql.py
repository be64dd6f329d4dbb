"""Load-side operators return the same rows as their reference SQL."""

from __future__ import annotations

import os

import pytest

from quire.operators import responses_sql as sql
from quire.plans import load

from tests.conftest import assert_same_rows, data_dir

CASES = {
    "read_author_catalog": sql.READ_AUTHOR_CATALOG,
    "read_title_catalog": sql.READ_TITLE_CATALOG,
    "dedupe_responses": sql.DEDUPE_RESPONSES,
    "parse_poem_responses": sql.PARSE_POEM_RESPONSES,
    "classify_responses": sql.CLASSIFY_RESPONSES,
    "multi_match_titles": sql.MULTI_MATCH_TITLES,
    "unknown_authors": sql.UNKNOWN_AUTHORS,
    "merge_authors": sql.MERGE_AUTHORS,
    "merge_poems": sql.MERGE_POEMS,
    "append_lines": sql.APPEND_LINES,
    "ingest_corpus": sql.INGEST_CORPUS,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    path = os.path.join(data_dir(), scale)
    df = getattr(load, name)(spark, path)
    assert_same_rows(df, CASES[name], path)


def test_json_types_decide_field_values(spark):
    from pyspark.sql import functions as F

    from quire.operators import responses as rs

    # Made-up replies with fields of the wrong JSON type.
    bodies = [
        (1, '[{"author": 5, "title": "T", "linecount": 3, "lines": ["a"]}]'),
        (2, '[{"author": "A", "title": "T2", "linecount": 12.5, "lines": ["a"]}]'),
        (3, '[{"author": "A", "title": "T3", "linecount": "007", "lines": "a"}]'),
        (4, '[{"author": "A", "title": "T4", "linecount": null, "lines": ["a", null]}]'),
        (5, '[{"author": "A", "title": "T5", "linecount": 99999999999, "lines": []}]'),
        (6, '  [{"author": "A", "title": "T6", "linecount": "4", "lines": ["x", null]}]  '),
        (7, '{"author": "A"}'),
    ]
    df = spark.createDataFrame(
        [(s, f"t{s}", 200, b) for s, b in bodies], "seq long, request_title string, status int, body string"
    ).withColumn("fetched_at", F.current_timestamp())
    got = {r.seq: r for r in rs.parse_poem_responses(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert got[1].author is None and got[1].line_count == 3
    assert got[2].line_count is None
    assert got[3].line_count == 7 and got[3].lines is None
    assert got[4].line_count is None and got[4].lines == ["a", None]
    assert got[5].line_count is None
    assert got[6].lines == ["x", None] and got[6].line_count == 4
    authors = spark.createDataFrame([(1, "A")], "author_id long, author_name string")
    empty_catalog = spark.createDataFrame([], "entry_seq long, author_name string")
    empty_poems = spark.createDataFrame([], "poem_id long, author_id long, poem_title string, line_count int, source_title string")
    outcomes = {r.seq: r.outcome for r in rs.classify_responses(df, empty_catalog, authors, empty_poems).collect()}
    assert outcomes == {
        1: "missing_field", 2: "bad_linecount", 3: "missing_field", 4: "missing_field",
        5: "bad_linecount", 6: "accepted", 7: "not_json_array",
    }
