from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rareline.llm import vectors
from rareline.llm.vectors import largest_products, nearest, nearest_neighbours, top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def _rows(count=300, size=24):
    """Made-up clustered vectors with copies, ties and odd values."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, size))
    points = (centres[rng.integers(0, 6, count)] + rng.normal(size=(count, size)) * 0.4) * rng.choice([0.1, 1, 5], count)[:, None]
    points[40:90] = points[10]
    rows = [(i, [float(x) for x in p], "clash") for i, p in enumerate(points.astype(np.float32))]
    odd = [None, [], [0.0] * size, [math.nan] + [1.0] * (size - 1), [math.inf] * size, [None] + [1.0] * (size - 1), [1.0]]
    return rows + [(1000 + 50 * i, v, None) for i, v in enumerate(odd)] + [(None, rows[0][1], None), rows[0]]


def _brute(rows, every, k, score, zero):
    good = {i: np.array(v, float) for i, v, *_ in rows if i is not None and v and len(v) > 1 and None not in v and np.isfinite(v).all() and (zero or any(v))}
    out = {}
    for q in good:
        if q % every == 0:
            out[q] = sorted((score(good[q], v), i) for i, v in good.items() if i != q)[:k]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out.setdefault(r.query_id, []).append((r.score, r[2]))
        assert len(out[r.query_id]) == r["rank"]
    return out


def _euclid(a, b):
    return float(np.sqrt(((a - b) ** 2).sum()))


def test_all_lists_probed_find_the_nearest(spark):
    rows = _rows()
    found = _found(nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, k=7, recall=1.0))
    expected = _brute(rows, 10, 7, _euclid, zero=False)
    assert found.keys() == expected.keys()
    hits = sum(len({i for _, i in found[q]} & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.98 * 7 * len(expected)
    assert found[40] == [(0.0, i) for i in (10, 41, 42, 43, 44, 45, 46)]


def test_products_are_exact(spark):
    rows = [(i, v and [x if x is None or not math.isfinite(x) else float(math.floor(9 * x)) for x in v], s) for i, v, s in _rows()]
    found = _found(largest_products(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, k=7))
    expected = _brute(rows, 10, 7, lambda a, b: -int(a @ b), zero=True)
    assert found == {q: [(-s, i) for s, i in best] for q, best in expected.items()}


@pytest.mark.parametrize("search", [nearest, largest_products])
def test_few_or_no_rows(spark, search):
    assert search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    three = spark.createDataFrame([(i, [1.0, float(i)], None) for i in range(3)], SCHEMA)
    assert search(three, F.lit(True)).count() == 6


@pytest.mark.parametrize(("search", "task"), [(nearest, "_search_list"), (largest_products, "_search_group")])
def test_no_task_holds_all_queries(spark, monkeypatch, search, task):
    def sizes(k, members, queries):
        return pa.table({"query_id": [len(queries)], "id": [len(members)], "score": pa.array([0], kind)})

    kind = pa.float64() if search is nearest else pa.int64()
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(1, 9, 4)]) for i in range(600)]
    monkeypatch.setattr(vectors, "PART", 100)
    monkeypatch.setattr(vectors, task, sizes)
    all_lists = {"recall": 1.0} if search is nearest else {}
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") >= 0, **all_lists)
    assert 0 < max(r.query_id for r in found.collect()) < 200


def test_whole_table_recall(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()
    found, expected = _found(nearest_neighbours(spark, sf01)), _brute(rows, 100, 10, _euclid, zero=False)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in best}) for q, best in expected.items())
    assert hits >= 0.95 * 10 * len(expected)


def test_whole_table_products(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = [(i, v and list(np.floor(256 * np.array(v, float)))) for i, v in rows]
    expected = _brute(whole, 50, 5, lambda a, b: -int(a @ b), zero=True)
    assert _found(top_products(spark, sf01)) == {q: [(-s, i) for s, i in best] for q, best in expected.items()}
