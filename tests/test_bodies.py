"""Reply bodies: large ones decode like small ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quire.operators import responses
from tests.conftest import data_dir


def results(df):
    return sorted(map(str, df.collect()))


def test_bodies_above_the_limit(spark, monkeypatch):
    # Made-up replies; the limit is lowered so that all of them are above it.
    bodies = [
        '[{"author": "Ada", "title": "Ash", "linecount": "2", "lines": ["a", null]}]',
        '{"author": "Ada"}',
        ' [{"author": 1, "lines": "x"}, {}]',
        "[]",
        '[{"author": "Ada"',
        None,
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, body string")
    want = results(responses.decoded(df))
    monkeypatch.setattr(responses, "VARIANT_BYTES", 1)
    # As if no record fitted into one value.
    from_json = F.from_json
    monkeypatch.setattr(
        responses.F, "from_json", lambda c, schema: F.lit(None).cast(schema) if schema == "array<variant>" else from_json(c, schema)
    )
    assert results(responses.decoded(df)) == want
