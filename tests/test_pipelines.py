"""The classifier pipelines on a small made-up table with columns of its own."""

from __future__ import annotations

import os

import pytest
from rareline.operators.ranking import sort_rows


@pytest.fixture()
def visits(spark):
    # Made-up rows: the outcome follows the load and the ward.
    rows = [(i, float(i * 7 % 50), "ab"[i * 7 % 50 > 25], float(i % 3), int(i * 7 % 50 + i % 5 > 28)) for i in range(400)]
    return spark.createDataFrame(rows, "visit long, load double, ward string, noise double, outcome int")


def test_sort_puts_nulls_first_when_ascending(spark):
    rows = spark.createDataFrame([(2,), (None,), (1,)], "x int")
    assert [r.x for r in sort_rows(rows, "x").collect()] == [None, 1, 2]
    assert [r.x for r in sort_rows(rows, "x", ascending=False).collect()] == [2, 1, None]
