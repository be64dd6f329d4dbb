"""The bitmap of keys lets all its keys pass and few others."""

from __future__ import annotations

import numpy as np
import pytest

from quire.llm.keyfilter import KeyFilter


@pytest.mark.parametrize("places", [1, 3])
def test_keys_pass(spark, places):
    keys = np.random.default_rng(places).integers(-(1 << 63), 1 << 63, 400_000)
    table = spark.createDataFrame([(int(k),) for k in keys[:200_000]], "key long")
    passed = KeyFilter(table, "key", places).may_have(keys.view(np.uint64))
    assert passed[:200_000].all()
    assert passed[200_000:].mean() < (0.003 if places == 1 else 1e-4)
