"""A small load batch through the whole ingest and the analyses.

Every name, title and line here is made up for the test.  The batch holds one
reply for each reject reason; only rejected records contain the word 'noon',
so 'noon' in any result shows a leak.  Expected values were worked out by
hand from the rules.
"""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.operators import analytics as an
from quire.operators import responses as rs
from quire.plans import load, report
from quire.schemas import TABLES
from quire.sources.corpus import open_corpus

CATALOG = ["Ada Vale", "Bo Reed", "Ada Vale", "Cy Moss"]

REPLIES = [
    (1, 200, [{"author": "Ada Vale", "title": "1. Night Song.", "linecount": "3",
               "lines": ['"Night, night and May"', "", "love  the Night --", "* * *"]}], "accepted"),
    (2, 200, [{"author": "Bo Reed", "title": "Dawn (II)", "linecount": 5,
               "lines": ["O'er thy heart", "love, love. Love", "dawn may come", "my heart", "of winter"]}], "accepted"),
    (3, 200, [{"author": "Bo Reed", "title": "1. Night Song.", "linecount": "1", "lines": ["noon"]}], "duplicate_title"),
    (4, 200, [{"author": "Nobody", "title": "Ash", "linecount": "1", "lines": ["noon"]}], "unknown_author"),
    (5, 200, [{"author": "Ada Vale", "title": "Ash", "linecount": "1", "lines": ["so be it"]}], "accepted"),
    (6, 200, [{"author": "Cy Moss", "title": "Ode", "linecount": "1", "lines": ["noon"]},
              {"author": "Bo Reed", "title": "Ode", "linecount": "1", "lines": ["noon"]}], "not_single_match"),
    (7, 200, [], "not_single_match"),
    (8, 200, {"author": "Cy Moss", "title": "Bare", "linecount": "1", "lines": ["noon"]}, "not_json_array"),
    (9, 200, "[{", "not_json_array"),
    (10, 500, "", "http_error"),
    (11, 200, [{"author": "Cy Moss", "title": "No Count", "lines": ["noon"]}], "missing_field"),
    (12, 200, [{"author": "Cy Moss", "title": "No Lines", "linecount": "1"}], "missing_field"),
    (13, 200, [{"author": "Cy Moss", "title": "Odd", "linecount": "many", "lines": ["noon"]}], "bad_linecount"),
    (14, 200, [{"author": "Bo Reed", "title": "Epic", "linecount": "5000", "lines": ["winter sea"]}], "accepted"),
]

STOP_WORDS = ["and", "the", "thy", "come", "so", "be", "it", "of", "my"]

FETCHED = datetime.datetime(2026, 3, 2, 12, 0, 0)


def _write_corpus(spark, root, authors=None, poems=None, lines=None):
    frames = {
        "author_catalog": spark.createDataFrame(list(enumerate(CATALOG, start=1)), TABLES["author_catalog"]),
        "title_catalog": spark.createDataFrame([(s, f"t{s}") for s, *_ in REPLIES], TABLES["title_catalog"]),
        "responses": spark.createDataFrame(
            [
                (s, f"t{s}", status, body if isinstance(body, str) else json.dumps(body), FETCHED)
                for s, status, body, _ in REPLIES
            ],
            TABLES["responses"],
        ),
        "stop_words": spark.createDataFrame([(w, "custom") for w in STOP_WORDS], TABLES["stop_words"]),
        "authors": authors if authors is not None else spark.createDataFrame([], TABLES["authors"]),
        "poems": poems if poems is not None else spark.createDataFrame([], TABLES["poems"]),
        "poem_lines": lines if lines is not None else spark.createDataFrame([], TABLES["poem_lines"]),
    }
    for name, df in frames.items():
        df.select(*TABLES[name].fieldNames()).write.parquet(f"{root}/{name}.parquet")
    return open_corpus(spark, root)


@pytest.fixture(scope="module")
def loaded(spark):
    corpus = _write_corpus(spark, tempfile.mkdtemp(prefix="quire-golden-"))
    return corpus, load.ingest(corpus)


def test_outcomes_follow_rule_order(spark, loaded):
    corpus, _ = loaded
    got = {r.seq: r.outcome for r in rs.classify_responses(
        corpus.responses, corpus.author_catalog, corpus.authors, corpus.poems).collect()}
    assert got == {s: outcome for s, _, _, outcome in REPLIES}


def test_stored_tables(loaded):
    _, result = loaded
    assert sorted(tuple(r) for r in result.corpus.authors.collect()) == [(1, "Ada Vale"), (2, "Bo Reed"), (3, "Cy Moss")]
    poems = sorted((r.poem_id, r.author_id, r.poem_title, r.line_count) for r in result.corpus.poems.collect())
    assert poems == [(1, 1, "Night Song", 3), (2, 2, "Dawn (II)", 5), (3, 1, "Ash", 1), (4, 2, "Epic", 5000)]
    lines = result.corpus.lines.collect()
    assert len(lines) == 9
    assert sorted(r.line_number for r in lines if r.poem_id == 1) == [1, 3]
    assert len({r.line_id for r in lines}) == 9 and max(r.line_id for r in lines) == 11
    assert not any("noon" in r.line_content for r in lines)
    rejects = {r.seq: r.outcome for r in result.rejects.collect()}
    assert set(rejects) == {3, 4, 6, 7, 8, 9, 10, 11, 12, 13}
    accepted = {r.seq: (r.source_title, r.author_name, r.line_count, r.lines_kept) for r in result.accepted.collect()}
    assert accepted == {
        1: ("1. Night Song.", "Ada Vale", 3, 2),
        2: ("Dawn (II)", "Bo Reed", 5, 5),
        5: ("Ash", "Ada Vale", 1, 1),
        14: ("Epic", "Bo Reed", 5000, 1),
    }


def test_analyses_over_the_load(spark, loaded):
    corpus, result = loaded
    poems, lines, authors = result.corpus.poems, result.corpus.lines, result.corpus.authors
    dist = {r.length_category: r.poem_count for r in an.length_distribution(poems).collect()}
    assert dist == {"Very Short (1-4 lines)": 2, "Short (5-14 lines)": 1, "Very Long (50+ lines)": 1}
    top = [(r.author_name, r.poem_count, r.total_lines) for r in an.top_authors(poems, authors).orderBy("position").collect()]
    assert top == [("Ada Vale", 2, 4), ("Bo Reed", 2, 5005)]
    times = {r.word: r.frequency for r in an.time_word_frequency(lines, poems).collect()}
    assert times == {"may": 2, "night": 2, "winter": 2, "dawn": 1}
    no_may = {r.word: r.frequency for r in an.time_word_frequency_no_may(lines, poems).collect()}
    assert no_may == {"night": 2, "winter": 2, "dawn": 1}
    theme = [(r.word, r.frequency) for r in an.top_theme_words(lines, poems, corpus.stop_words).orderBy("position").collect()]
    assert theme == [("heart", 2), ("love", 2), ("may", 2), ("night", 2), ("winter", 2), ("dawn", 1), ("love.", 1), ("sea", 1)]
    diversity = sorted(tuple(r) for r in an.word_diversity(lines, poems).collect())
    assert diversity == [(1, 3, 6), (2, 5, 10)]
    assert an.length_outliers(poems).count() == 0
    tokens = an.word_counts(lines, poems).agg(F.sum("frequency")).first()[0]
    assert tokens == 26


def _tables(corpus):
    return [sorted(map(str, t.collect())) for t in (corpus.authors, corpus.poems, corpus.lines)]


def test_reload_adds_nothing(spark, loaded):
    batch, result = loaded
    second = load.ingest(batch, result.corpus)
    assert second.accepted.count() == 0
    assert _tables(second.corpus) == _tables(result.corpus)


def test_reload_finds_renamed_poems_of_older_loads(spark):
    # A poem stored before received titles were kept, under its raw title.
    older = spark.createDataFrame([(1, 1, "1. Night Song.", 3, None)], TABLES["poems"])
    authors = spark.createDataFrame([(1, "Ada Vale")], TABLES["authors"])
    batch = _write_corpus(spark, tempfile.mkdtemp(prefix="quire-golden-"), authors, older)
    first = load.ingest(batch)
    assert 1 not in {r.seq for r in first.accepted.collect()}
    assert "Night Song" in {r.poem_title for r in first.corpus.poems.collect()}
    second = load.ingest(batch, first.corpus)
    assert second.accepted.count() == 0
    assert _tables(second.corpus) == _tables(first.corpus)


def test_the_stored_load_opens_as_a_corpus(spark, loaded):
    _, result = loaded
    rows = report.corpus_report(spark, result.corpus.root).collect()
    assert ("top_authors", "Ada Vale", 2, 4) in {(r.section, r.label, r.value, r.extra) for r in rows}
