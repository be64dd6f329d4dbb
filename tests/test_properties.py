"""Properties that hold for any input, and checks on the physical plans."""

from __future__ import annotations

import contextlib
import io
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions.text import clean_line, clean_title
from quire.operators import analytics as an
from quire.operators import responses as rs
from quire.plans import analyses, cleaning, load
from quire.sources.corpus import open_corpus

from tests.conftest import data_dir

TEXT = st.text(
    alphabet=st.sampled_from(list("aZ9 \t'\"-.,!()“”é夜*") + [" ", " ", "٣"]), max_size=30
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_line_cleaner_is_idempotent_and_trimmed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(clean_line("v").alias("a")).select("a", clean_line("a").alias("b")).collect()
    for r in rows:
        assert r.a == r.b
        assert '"' not in r.a
        assert r.a == "" or (r.a[0].isascii() and r.a[0].isalnum() and r.a[-1].isascii() and r.a[-1].isalnum())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_title_cleaner_removes_quotes_and_odd_white_space(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    # Step 7 may leave a trailing space before the group is put back, so a
    # double space can occur, and only one leading number is removed; double
    # quotes and white space other than U+0020 cannot survive.
    for r in df.select(clean_title("v").alias("t")).collect():
        assert '"' not in r.t and "\t" not in r.t and "\u00a0" not in r.t


def test_results_do_not_depend_on_partitioning(spark):
    c = open_corpus(spark, os.path.join(data_dir(), "sf0.01"))
    one = an.top_theme_words(c.lines.coalesce(1), c.poems, c.stop_words).collect()
    many = an.top_theme_words(c.lines.repartition(13), c.poems.repartition(5), c.stop_words).collect()
    assert one == many
    ids_one = rs.classify_responses(c.responses.coalesce(1), c.author_catalog, c.authors, c.poems)
    ids_many = rs.classify_responses(c.responses.repartition(11), c.author_catalog, c.authors, c.poems)
    assert sorted(tuple(r) for r in ids_one.collect()) == sorted(tuple(r) for r in ids_many.collect())


def test_every_seq_gets_exactly_one_outcome(spark):
    path = os.path.join(data_dir(), "odd")
    c = open_corpus(spark, path)
    outcomes = load.classify_responses(spark, path)
    assert outcomes.count() == c.responses.select("seq").distinct().count()
    assert outcomes.select("seq").distinct().count() == outcomes.count()
    assert outcomes.filter(F.col("outcome").isNull()).count() == 0


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_core_plans_run_without_python(spark, sf001):
    for job in (analyses.top_theme_words, analyses.word_diversity, load.classify_responses, cleaning.title_fixpoint):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan, job.__name__


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _plan(analyses.author_word_profile(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(analyses.length_outliers(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_count), GreaterThan(line_count,5000)]" in plan
    assert "ReadSchema: struct<poem_id:bigint,poem_title:string,line_count:int>" in plan


def test_session_settings_apply(spark):
    from quire.session import CORPUS_SETTINGS, build_session

    session = build_session(extra={"spark.sql.shuffle.partitions": "8"})
    assert session is spark
    for key in ("spark.sql.adaptive.skewJoin.enabled", "spark.sql.session.timeZone"):
        assert session.conf.get(key) == CORPUS_SETTINGS[key]


def test_corpus_lines_are_those_of_given_poems(spark):
    from quire.operators import tokens as tk

    lines = spark.createDataFrame(
        [(1, 1, 1, "a"), (2, 2, 1, "b"), (3, None, 1, "c"), (4, 9, 1, "d"), (5, 1, 2, "e")],
        "line_id long, poem_id long, line_number int, line_content string",
    )
    poems = spark.createDataFrame([(1,), (2,), (3,)], "poem_id long")
    assert sorted(r.line_id for r in tk.corpus_lines(lines, poems).collect()) == [1, 2, 5]
