"""Chart datasets, the report and the audit match their reference SQL."""

from __future__ import annotations

import os

import pytest

from quire.operators import charts_sql as sql
from quire.plans import report

from tests.conftest import assert_same_rows, data_dir

CASES = {
    "length_share": sql.LENGTH_SHARE,
    "time_word_share": sql.TIME_WORD_SHARE,
    "theme_word_weights": sql.THEME_WORD_WEIGHTS,
    "length_diversity_correlation": sql.LENGTH_DIVERSITY_CORRELATION,
    "diversity_trend": sql.DIVERSITY_TREND,
    "corpus_report": sql.CORPUS_REPORT,
    "cleaning_audit": sql.CLEANING_AUDIT,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    path = os.path.join(data_dir(), scale)
    assert_same_rows(getattr(report, name)(spark, path), CASES[name], path)


def test_export_chart_data_writes_every_dataset(spark, sf001):
    rows = {r.dataset: r.rows for r in report.export_chart_data(spark, sf001).collect()}
    assert set(rows) == {
        "length_share", "author_ranking", "time_word_share", "theme_word_weights",
        "diversity_points", "length_diversity_correlation",
    }
    assert rows["length_diversity_correlation"] == 1
    assert rows["author_ranking"] == 10
    assert rows["diversity_points"] > 0


def test_run_sql_with_parameters(spark, sf001):
    df = report.run_sql(spark, sf001, "SELECT count(*) AS n FROM poems WHERE line_count > :k", {"k": 50})
    want = report.run_sql(spark, sf001, "SELECT count(*) AS n FROM poems WHERE line_count > 50").first().n
    assert df.first().n == want
    assert report.run_sql(spark, sf001).count() > 0
