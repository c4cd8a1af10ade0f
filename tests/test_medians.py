"""Medians and the claims' distance from their peers."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from rareline.operators.medians import medians
from rareline.plans import claims as C
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_peer_outliers_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(C.claims_peer_outliers(spark, folder), folder, C.CLAIMS_PEER_OUTLIERS_SQL)


def test_medians_equal_a_direct_calculation(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([1, 2, 3, rng.randint(0, 9999)]), rng.random()) for _ in range(3001)]
    rows += [("one", 4, None), ("two", 1, 1.0), ("two", 2, 8.0)]
    groups = defaultdict(list)
    for g, x, y in rows:
        groups[g].append((x, y))
    middle = lambda values: statistics.median(v) if (v := [x for x in values if x is not None]) else None
    expected = {(g, *(middle(c) for c in zip(*v))) for g, v in groups.items()}
    assert {tuple(r) for r in medians(spark.createDataFrame(rows, "g string, x int, y double"), "g", ["x", "y"]).collect()} == expected


def test_outliers_by_hand(spark):
    rows = [(1, "t", 10, 5, "Y"), (2, "t", 12, 5, "N"), (3, "t", 20, 5, None), (4, "t", 14, 9, "N"), (5, "u", 1, 1, "N")]
    claims = spark.createDataFrame(rows, "id int, kind string, a int, b int, label string")
    got = sorted(map(tuple, C.peer_outliers(claims, ["kind"], ["a", "b"], ["id", "label"]).collect()))
    # a: median 13, distances 3, 1, 7, 1 with median 2; b: median distance 0, so it is skipped.
    assert got == [(1, 4, 1.5, "a", "Y"), (2, 4, 0.5, "a", "N"), (3, 4, 3.5, "a", None), (4, 4, 0.5, "a", "N"), (5, 1, None, None, "N")]
