"""What is sent between tasks: texts stay where they are read as far as possible."""

from __future__ import annotations

import os

from quire.operators import analytics, charts, mentions, similarity, tokens
from quire.plans import load
from quire.sources.corpus import open_corpus

LINES = "line_id long, poem_id long, line_number int, line_content string"
POEMS = "poem_id long, author_id long, poem_title string, line_count int, source_title string"


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def small_tables(spark):
    poems = spark.createDataFrame([(1, 1, "Rain", 2, None), (2, 2, "Snow", 1, None)], POEMS)
    rows = [(1, 1, 1, "Soft rain falls"), (2, 1, 2, "on the soft town"), (3, 2, 1, "White snow falls"), (4, 2, 1, "again"), (5, 9, 1, "lost")]
    return spark.createDataFrame(rows, LINES), poems


def test_corpus_words_are_counted_without_sorting_the_lines(spark, capsys):
    counts = analytics.corpus_word_counts(*small_tables(spark))
    assert "poem_id" not in "".join(x for x in plan_of(counts, capsys).splitlines() if "Sort " in x or "hashpartitioning" in x)
    assert dict(map(tuple, counts.collect())) == {"soft": 2, "rain": 1, "falls": 2, "on": 1, "the": 1, "town": 1, "white": 1, "snow": 1, "again": 1}


def test_lines_of_a_first_load_are_read_without_a_join(spark, sf0001, capsys):
    loaded = load.ingest(open_corpus(spark, sf0001)).corpus
    assert "Join" not in plan_of(loaded.lines, capsys)
    assert loaded.lines.select("line_id").distinct().count() == loaded.lines.count()


def test_words_are_sent_from_small_pieces(spark, capsys):
    points = analytics.word_diversity(*small_tables(spark))
    below = plan_of(points, capsys).split("Generate", 1)[1]
    assert "hashpartitioning(poem_id" in below
    assert sorted(map(tuple, points.collect())) == [(1, 2, 5), (2, 1, 4)]


def test_correlation_sends_words_from_small_pieces(spark, capsys):
    found = charts.length_diversity_correlation(analytics.word_diversity(*small_tables(spark)))
    assert "hashpartitioning(poem_id" in plan_of(found, capsys).split("Generate", 1)[1]
    assert tuple(found.collect()[0]) == (2, 1.0)


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    # Read by one task, as a long table in few files would be.
    lines = spark.range(100).selectExpr("id line_id", "id % 7 poem_id", "CAST(id AS INT) line_number", "'Soft rain' line_content").coalesce(1)
    monkeypatch.setattr(tokens, "TASK_LINES", 1)
    dealt = tokens.words_by_poem(tokens.words, lines)
    assert dealt.rdd.getNumPartitions() == 101
    assert dealt.count() == 200


def test_author_blocks_grow_with_the_authors(spark, monkeypatch):
    n = 23
    authors = spark.createDataFrame([(i, f"Author {i:02}") for i in range(n)], "author_id long, author_name string")
    poems = spark.createDataFrame([(i, i, f"Poem {i}", 1, None) for i in range(n)], POEMS)
    texts = [" ".join(f"word{j}" for j in range(1, 9) if i % j == 0) for i in range(n)]
    lines = spark.createDataFrame([(i, i, 1, text) for i, text in enumerate(texts)], LINES)
    stops = spark.createDataFrame([("the", "short")], "word string, list_name string")

    def found() -> list:
        rows = similarity.author_similarity(lines, poems, authors, stops).collect()
        return sorted((r.author_name, r.position, r.other_author, round(r.similarity, 9)) for r in rows)

    whole = found()
    monkeypatch.setattr(similarity, "SMALLEST_BLOCK", 2)
    monkeypatch.setattr(similarity, "AUTHOR_BLOCKS", 4)
    assert len(whole) == 3 * n and found() == whole


def test_only_lines_with_a_likely_title_are_sent(spark, capsys):
    lines, poems = small_tables(spark)
    titled = spark.createDataFrame([(1, 1, "Soft Town", 2, None), (2, 2, "White Snow!", 1, None), (3, 2, "Snow falls", 0, None)], POEMS)
    found = mentions.title_mentions(titled, lines)
    plan = plan_of(found, capsys)
    assert "Generate" not in plan and "Exchange" not in plan.split("MapInArrow", 1)[1].split("Scan", 1)[0]
    assert [tuple(r) for r in found.collect()] == [("snow falls", 1, 1)]
    assert mentions.title_mentions(poems.limit(0), lines).count() == mentions.title_mentions(titled, lines.limit(0)).count() == 0
