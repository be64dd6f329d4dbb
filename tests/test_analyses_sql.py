"""Each analysis returns the same rows as its reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from quire.operators import analytics_sql as sql
from quire.plans import analyses

from tests.conftest import assert_same_rows, data_dir

CASES = {
    "length_distribution": sql.LENGTH_DISTRIBUTION,
    "author_productivity": sql.AUTHOR_PRODUCTIVITY,
    "top_authors": sql.TOP_AUTHORS,
    "top_author_share": sql.TOP_AUTHOR_SHARE,
    "author_length_buckets": sql.AUTHOR_LENGTH_BUCKETS,
    "length_outliers": sql.LENGTH_OUTLIERS,
    "time_word_frequency": sql.TIME_WORD_FREQUENCY,
    "time_word_frequency_no_may": sql.TIME_WORD_FREQUENCY_NO_MAY,
    "time_word_categories": sql.TIME_WORD_CATEGORIES,
    "time_words_by_author": sql.TIME_WORDS_BY_AUTHOR,
    "theme_word_frequency": sql.THEME_WORD_FREQUENCY,
    "top_theme_words": sql.TOP_THEME_WORDS,
    "word_document_frequency": sql.WORD_DOCUMENT_FREQUENCY,
    "word_counts": sql.WORD_COUNTS,
    "word_diversity": sql.WORD_DIVERSITY,
    "vocabulary_per_author": sql.VOCABULARY_PER_AUTHOR,
    "author_word_profile": sql.AUTHOR_WORD_PROFILE,
    "bigram_frequency": sql.BIGRAM_FREQUENCY,
    "tfidf_keywords": sql.TFIDF_KEYWORDS,
    "poem_text_stats": sql.POEM_TEXT_STATS,
    "corpus_summary": sql.CORPUS_SUMMARY,
    "line_tokens": sql.LINE_TOKENS,
    "catalog_coverage": sql.CATALOG_COVERAGE,
    "line_length_profile": sql.LINE_LENGTH_PROFILE,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(analyses, name)(spark, sf001)
    assert_same_rows(df, CASES[name], sf001)


@pytest.mark.parametrize("name", ["time_word_frequency", "top_theme_words", "word_diversity", "tfidf_keywords", "catalog_coverage", "line_length_profile"])
def test_odd_tables(spark, name):
    odd = os.path.join(data_dir(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    df = getattr(analyses, name)(spark, odd)
    assert_same_rows(df, CASES[name], odd)
