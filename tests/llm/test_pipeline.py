"""The pipeline's stages: what they keep, and that odd rows pass through."""

from __future__ import annotations

import corpus_pipeline
from quire.llm.tables import read_documents


def test_stages_keep_their_promises(spark, corpus):
    docs = before = read_documents(spark, corpus)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == before.columns
    texts = [r.text for r in docs.collect()]
    assert len(texts) == len(set(texts)) and 0.5 * before.count() < len(texts) < before.count()
    last = corpus_pipeline.run(spark, corpus)
    assert "text" not in last.columns and last.filter("not restored").count() == 0
    assert last.select("doc_id").distinct().count() <= len(texts)


def test_odd_and_empty_tables(spark, odd_folder, empty_folder):
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
