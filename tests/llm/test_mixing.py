from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rareline.llm.mixing import balance, land, mix_documents, mixture, source_mix, targets
from tests.llm import made


def test_targets_cap_small_sources_and_share_the_rest():
    found = targets({"b": 10, "a": 1, None: 100, "c": 50}, (5, 2, 1), 3)
    assert found["a"] == 3 and found["b"] == 30
    assert found["c"] == pytest.approx(128 / 6) and found[None] == pytest.approx(128 * 5 / 6)


def test_targets_of_nothing():
    assert targets({}, (5, 2, 1), 3) == {}
    assert targets({"a": 0}, (5, 2, 1), 3) == {"a": 0}


@pytest.mark.parametrize("seed", range(5))
def test_balance_keeps_both_totals(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 7, 7, 500, rng.randint(1, 9000)]) for _ in range(300)]
    found = balance(sizes, [0.37] * 300, rng)
    assert sum(0 < c < 1 for c in found) <= 2
    assert sum(found) == pytest.approx(0.37 * 300)
    assert sum(c * s for c, s in zip(found, sizes, strict=True)) == pytest.approx(0.37 * sum(sizes), rel=1e-6)
    assert set(land(sizes, found)) <= {0.0, 1.0}


def test_made_rows_mix_near_their_targets(spark):
    docs = spark.createDataFrame(made.documents(count=200), made.SCHEMA)
    rows = mixture(docs).collect()
    assert len(rows) == docs.count()
    taken, largest = Counter(), defaultdict(int)
    for r in rows:
        assert r.taken == r.size * r.copies and r.copies <= 3
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    for r in rows:
        assert abs(taken[r.source] - r.target) <= largest[r.source]
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_an_empty_table_gives_no_rows(spark):
    assert mix_documents(spark.createDataFrame([], made.SCHEMA)).count() == 0


def test_reruns_agree_on_the_whole_table(spark, sf001):
    first = Counter(tuple(r) for r in source_mix(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert Counter(tuple(r) for r in source_mix(spark, sf001).collect()) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
