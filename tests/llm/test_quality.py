from __future__ import annotations

import random

import numpy as np

from rareline.llm import quality
from tests.llm import made


def _auc(scores, labels):
    good, bad = [np.array([s for s, x in zip(scores, labels, strict=True) if x == k]) for k in (1, 0)]
    return (good[:, None] > bad[None]).mean() + (good[:, None] == bad[None]).mean() / 2


def test_gradients_agree_with_differences():
    weights = {k: v.astype(np.float64) for k, v in quality.initial(3).items()}
    weights["shift"] += 0.1  # away from the kink that an empty text sits on
    texts, labels = [b"hello world, this is it", b"", b"x" * 40, b"ABC def"], np.array([1.0, 0, 1, 0])

    def loss():
        p = quality.score_texts(weights, texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = quality._gradients(weights, texts, labels)
    for name, at in (("first", (3, 4)), ("second", (20, 7)), ("mix", 5), ("bias", 0), ("shift", 2), ("vectors", (ord("o"), 3))):
        before = weights[name][at]
        weights[name][at] = before + 1e-4
        above = loss()
        weights[name][at] = before - 1e-4
        slope = (above - loss()) / 2e-4
        weights[name][at] = before
        assert abs(slope - found[name][at]) < 1e-3


def test_long_texts_score_as_their_parts_do(monkeypatch):
    weights = quality.initial(1)
    rng = random.Random(1)
    texts = [bytes(rng.randrange(97, 123) for _ in range(n)) for n in (5000, 3, 16, 17)]
    whole = quality.score_texts(weights, texts)
    monkeypatch.setattr(quality, "STEP_BYTES", 800)
    assert np.allclose(quality.score_texts(weights, texts), whole, atol=1e-6)


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame(made.documents(), made.SCHEMA)
    rows = quality.score(docs, quality.initial(1)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    assert quality.score(docs.limit(0), quality.fit(docs, labels)).count() == 0


def test_held_out_documents_are_told_apart(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in quality.quality_scores(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    truth = [labels[r.doc_id] for r in rows]
    assert _auc([r.score for r in rows], truth) > 0.9
    assert np.mean([r.predicted for r, x in zip(rows, truth, strict=True) if x == 1]) > 0.95
