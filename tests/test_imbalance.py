"""Training on rare frauds: strategies, alert budgets and expected losses."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rareline.plans import imbalance as I
from rareline.plans.payments import EVENTS_CTE, payment_fraud_classifier, uniform_sql
from tests.oracle import sql_rows


def test_strategies_share_the_test_events(spark, sf01):
    got = {r.strategy: r for r in I.payment_imbalance_strategies(spark, sf01).collect()}
    assert set(got) == set(I.STRATEGIES)
    train, u = uniform_sql("split", "txn_id"), uniform_sql("sample0", "txn_id")
    _, [expected] = sql_rows(
        sf01,
        f"""WITH {EVENTS_CTE}, t AS (SELECT *, {train} < 0.8 AS train FROM events),
        n AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t WHERE train),
        s AS (SELECT is_fraud FROM t, n WHERE train AND {u} < CASE WHEN is_fraud = 1 THEN (n - p)::DOUBLE / n ELSE p::DOUBLE / n END)
        SELECT n, p, (SELECT count(*) FROM s), (SELECT sum(is_fraud) FROM s),
               (SELECT count(*) FROM t WHERE NOT train), (SELECT sum(is_fraud) FROM t WHERE NOT train) FROM n""",
    )
    n, p, sampled, sampled_fraud, n_test, test_fraud = expected
    assert all((r.n_test, r.n_test_fraud) == (n_test, test_fraud) for r in got.values())
    assert all((got[s].n_train, got[s].n_train_fraud) == (n, p) for s in ("natural", "weighted"))
    assert (got["sampled"].n_train, got["sampled"].n_train_fraud) == (sampled, sampled_fraud)
    natural = {r.split: r.auc for r in payment_fraud_classifier(spark, sf01).collect()}
    assert got["natural"].test_auc == pytest.approx(natural["test"], abs=1e-6)
    # Balanced training finds more frauds.
    assert got["weighted"].recall > (got["natural"].recall or 0)


def _frame(spark, rows):
    table = spark.createDataFrame(rows, "txn_id long, split string, x array<double>, label double")
    return table.select("txn_id", "split", array_to_vector("x").alias("features"), "label")


def test_weighted_model_equals_newton_steps(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] + rng.normal(size=400) > 1.8).astype(float)
    frame = _frame(spark, [(i, "train", a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))])
    sizes = I.class_sizes(frame)
    model = I.fit_strategy(frame, "weighted", *sizes)
    w = np.where(y == 1, 400 / (2 * sizes[0]), 400 / (2 * sizes[1]))
    assert w.sum() == pytest.approx(400)
    center = (w[:, None] * x).sum(0) / w.sum()
    variance = (w[:, None] * (x - center) ** 2).sum(0) / (w.sum() - (w**2).sum() / w.sum())
    full, penalty, b = np.c_[x, np.ones(400)], np.diag([*(0.01 * variance), 0]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-full @ b))
        hessian = (full * (w * p * (1 - p))[:, None]).T @ full / w.sum() + penalty
        b -= np.linalg.solve(hessian, full.T @ (w * (p - y)) / w.sum() + penalty @ b)
    assert [*model.coefficients.toArray(), model.intercept] == pytest.approx(b.tolist(), abs=1e-3)


def test_one_class_trains_no_model(spark):
    rows = [(i, "train" if i % 2 else "test", [float(i)], float(i % 4 == 0)) for i in range(40)]
    got = I.compare_strategies(_frame(spark, rows)).collect()
    assert all(tuple(r)[3:] == (20, 10, None, None, 0.0) for r in got)
    assert {r.strategy: (r.n_train, r.n_train_fraud) for r in got} == {"natural": (20, 0), "weighted": (20, 0), "sampled": (0, 0)}
    empty = I.compare_strategies(_frame(spark, [])).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0, 0, None, None, None)] * 3


def test_budgets_by_hand(spark, scratch_dir):
    # 250 events: 0.1% rounds up to one alert, 1% to three, 10% is 25.
    rows = [(i, 10.0 * i, 1.0 - (i // 2) / 1000, int(i in (1, 2, 20, 200))) for i in range(250)]
    scored = spark.createDataFrame(rows, "txn_id long, amount double, score double, is_fraud int").repartition(7)
    got = I.alert_budgets(scored, I.ALERT_BUDGETS, f"{scratch_dir}/alerts").orderBy("budget_percent").collect()
    assert [tuple(r) for r in got] == [
        (0.1, 1, 0, 0.0, 0.0, 0.0), (0.5, 2, 1, 0.5, 0.25, 10.0), (1.0, 3, 2, 2 / 3, 0.5, 30.0),
        (5.0, 13, 2, 2 / 13, 0.5, 30.0), (10.0, 25, 3, 0.12, 0.75, 230.0),
    ]
    alerts = spark.read.parquet(f"{scratch_dir}/alerts").orderBy("rank").collect()
    assert [(r["rank"], r.txn_id) for r in alerts] == [(i + 1, i) for i in range(25)]


def test_larger_budgets_catch_no_less(spark, sf01):
    got = I.payment_alert_budget(spark, sf01).orderBy("budget_percent").collect()
    assert [r.budget_percent for r in got] == list(I.ALERT_BUDGETS)
    for small, large in zip(got, got[1:]):
        assert small.n_caught <= large.n_caught and small.amount_caught <= large.amount_caught
    assert got[-1].recall > 0.1  # a tenth of the events, by chance, holds a tenth of the frauds
    assert I.alert_budgets(spark.createDataFrame([], "txn_id long, amount double, score double, is_fraud int"), [1.0]).collect()[0][1:] == (0, 0, None, None, 0.0)


def test_calibration_by_hand(spark):
    schema = "txn_id long, amount double, score double, is_fraud int"
    known = [(1, 0.0, 0.1, 0), (2, 0.0, 0.2, 1), (3, 0.0, 0.4, 0), (4, 0.0, 0.6, 1), (5, 0.0, 0.6, 0), (6, 0.0, 0.9, 1)]
    rated = [(i, 10.0, s, 0) for i, s in enumerate([0.0, 0.15, 0.3, 0.5, 0.75, 1.0])]
    got = I.expected_losses(spark.createDataFrame(known, schema), spark.createDataFrame(rated, schema)).orderBy("txn_id").collect()
    # 0.2 and 0.4 are out of order and share their mean, as do the equal scores 0.6.
    assert [r.probability for r in got] == pytest.approx([0.0, 0.25, 0.5, 0.5, 0.75, 1.0])
    assert [r.expected_loss for r in got] == pytest.approx([10 * r.probability for r in got])


def test_probabilities_rise_and_add_up(spark, sf01):
    rows = I.payment_expected_loss(spark, sf01).orderBy("score").collect()
    assert len(rows) > 1000 and all(a.probability <= b.probability for a, b in zip(rows, rows[1:]))
    mean = sum(r.probability for r in rows) / len(rows)
    assert mean == pytest.approx(sum(r.is_fraud for r in rows) / len(rows), abs=0.01)
    scored = I.weighted_scores(spark, sf01).where("txn_id % 2 = 0")
    own = I.expected_losses(scored, scored).agg(F.sum("probability"), F.sum("is_fraud")).first()
    assert own[0] == pytest.approx(own[1])
    empty = I.expected_losses(scored.where("false"), scored).agg(F.count("probability"), F.count(F.lit(1))).first()
    assert empty[0] == 0 < empty[1] and math.isfinite(own[0])


def test_odd_table_runs(spark, odd_dir):
    assert I.payment_imbalance_strategies(spark, odd_dir).count() == 3
    assert I.payment_expected_loss(spark, odd_dir).count() > 0
