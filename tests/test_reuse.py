"""Quoted titles and reprints against plain comparisons of all texts."""

from __future__ import annotations

import os
import random

import pytest

from quire.operators import mentions
from quire.schemas import TABLES
from tests.conftest import assert_same_rows, data_dir


def test_who_quotes_a_title(spark):
    # Made up for the test.
    poems = [(1, 1, "1. The Old Sea!", 1, None), (2, 1, "Sea", 1, None), (3, 1, "the OLD sea", 1, None), (4, 1, "x", 1, None)]
    lines = [
        (1, 4, 1, "O the old, old sea; the Old -- Sea, the old sea"),
        (2, 4, 2, "the old seaside"),
        (3, 1, 1, "the old sea"),
        (4, 3, 1, "the old sea"),
        (5, 2, 1, "in THE OLD SEA"),
        (6, 4, 3, None),
        (7, 9, 1, "the old sea"),
    ]
    found = mentions.title_mentions(spark.createDataFrame(poems, TABLES["poems"]), spark.createDataFrame(lines, TABLES["poem_lines"]))
    assert [tuple(r) for r in found.collect()] == [("the old sea", 2, 2)]


def common(own, other):
    above = [0] * (len(other) + 1)
    for line in own:
        row = [0]
        for j, match in enumerate(other):
            row.append(above[j] + 1 if line == match else max(above[j + 1], row[j]))
        above = row
    return above[-1]


def in_order(part, whole):
    rest = iter(whole)
    return all(line in rest for line in part)
