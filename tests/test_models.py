"""Payment model jobs against brute-force computations of the same
quantities: a Newton solve of the logistic objective and rank-based AUC."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rareline.plans import payments as P
from tests.oracle import sql_rows

U_SPLIT = "(('0x' || substr(md5('split:' || txn_id::varchar), 1, 8))::bigint::double / 4294967296)"
EVENTS = "WITH e AS (SELECT * FROM payment_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1)"


def _train_matrix(folder):
    cols = ", ".join(f"coalesce({c}::DOUBLE, 0)" for c in P.PAYMENT_FEATURES)
    _, rows = sql_rows(folder, f"{EVENTS} SELECT {cols}, is_fraud FROM e WHERE {U_SPLIT} < 0.8")
    a = np.asarray(rows, dtype=float)
    return a[:, :-1], a[:, -1]


def newton_logistic(x, y, reg=0.01, iters=60):
    """Minimizes mean log loss + reg/2 * sum((w_j s_j)^2), intercept free,
    by Newton's method in standardized coordinates."""
    s = x.std(axis=0, ddof=1)
    live = s > 0
    mu = x[:, live].mean(axis=0)
    z = (x[:, live] - mu) / s[live]
    n, d = z.shape
    theta = np.zeros(d + 1)
    zb = np.hstack([np.ones((n, 1)), z])
    pen = np.full(d + 1, reg)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(zb @ theta)))
        grad = zb.T @ (p - y) / n + pen * theta
        hess = (zb * (p * (1 - p))[:, None]).T @ zb / n + np.diag(pen)
        theta -= np.linalg.solve(hess, grad)
    w = np.zeros(x.shape[1])
    w[live] = theta[1:] / s[live]
    b = theta[0] - np.sum(theta[1:] * mu / s[live])
    return w, b, s


def test_logistic_fit_matches_newton(spark, sf01):
    x, y = _train_matrix(sf01)
    w, b, s = newton_logistic(x, y)
    got = {r["position"]: r for r in P.payment_logistic_fit(spark, sf01).collect()}
    assert got[-1]["feature"] == "intercept"
    assert math.isclose(got[-1]["coefficient"], b, rel_tol=1e-4, abs_tol=1e-4)
    for j, name in enumerate(P.PAYMENT_FEATURES):
        r = got[j]
        assert r["feature"] == name
        assert math.isclose(r["std_coefficient"], w[j] * s[j], rel_tol=1e-4, abs_tol=1e-5), name
        if s[j] == 0:
            assert r["coefficient"] == 0.0


def _rank_auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = scores[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n_pos = labels.sum()
    n_neg = len(labels) - n_pos
    if n_pos == 0 or n_neg == 0:
        return None
    return (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_classifier_counts_and_auc(spark, sf01):
    out = {r["split"]: r for r in P.payment_fraud_classifier(spark, sf01).collect()}
    _, rows = sql_rows(
        sf01,
        f"{EVENTS} SELECT CASE WHEN {U_SPLIT} < 0.8 THEN 'train' ELSE 'test' END, count(*), sum(is_fraud) FROM e GROUP BY 1",
    )
    for split, n, npos in rows:
        assert (out[split]["n_rows"], out[split]["n_positive"]) == (n, npos)
    scored = P.payment_scoring(spark, sf01).toPandas()
    auc = _rank_auc(scored["margin"].to_numpy(), scored["is_fraud"].to_numpy())
    assert math.isclose(out["test"]["auc"], auc, rel_tol=1e-9)


def test_scoring_is_consistent(spark, sf01):
    coefs = {r["feature"]: r["coefficient"] for r in P.payment_logistic_fit(spark, sf01).collect()}
    scored = P.payment_scoring(spark, sf01).limit(200).toPandas()
    cols = ", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in P.PAYMENT_FEATURES)
    ids = ",".join(str(i) for i in scored["txn_id"])
    _, rows = sql_rows(sf01, f"{EVENTS} SELECT txn_id, {cols} FROM e WHERE txn_id IN ({ids})")
    feats = {r[0]: r[1:] for r in rows}
    for _, r in scored.iterrows():
        margin = coefs["intercept"] + sum(coefs[c] * v for c, v in zip(P.PAYMENT_FEATURES, feats[r["txn_id"]]))
        assert math.isclose(r["margin"], margin, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-margin)), rel_tol=1e-9)
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_signed_coefficients_order(spark, sf01):
    rows = P.payment_signed_coefficients(spark, sf01).collect()
    signs = [r["sign"] for r in rows]
    assert signs == sorted(signs, key=lambda s: 0 if s == "+" else 1)
    pos = [r["coefficient"] for r in rows if r["sign"] == "+"]
    neg = [r["coefficient"] for r in rows if r["sign"] == "-"]
    assert pos == sorted(pos, reverse=True) and neg == sorted(neg)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    top = P.payment_signed_coefficients(spark, sf01, top_n=2).collect()
    assert [r["feature"] for r in top] == [r["feature"] for r in rows[:2]]


def test_cross_validation_folds(spark, sf01):
    out = {r["fold"]: r for r in P.payment_cross_validated_auc(spark, sf01).collect()}
    u = "(('0x' || substr(md5('fold:' || txn_id::varchar), 1, 8))::bigint::double / 4294967296)"
    _, rows = sql_rows(sf01, f"{EVENTS} SELECT floor(4 * {u})::INTEGER, count(*), sum(is_fraud) FROM e GROUP BY 1")
    assert {f: (n, p) for f, n, p in rows} == {f: (r["n_events"], r["n_positive"]) for f, r in out.items()}
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in out.values())


@pytest.mark.parametrize("n_parts", [1, 5])
def test_auc_independent_of_partitioning(spark, n_parts):
    rng = np.random.default_rng(7)
    scores = rng.integers(0, 50, 3000).astype(float)
    labels = (rng.random(3000) < 0.2).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "s double, y int").repartition(n_parts)
    from rareline.operators.evaluation import roc_auc

    assert math.isclose(roc_auc(df, "s", "y").first()["auc"], _rank_auc(scores, labels), rel_tol=1e-12)


def test_keyed_split_survives_repartitioning(spark, sf01):
    ev = P.payment_events(spark, sf01, ["is_fraud"])
    a = {r["txn_id"]: r["split"] for r in P.with_split(ev).collect()}
    b = {r["txn_id"]: r["split"] for r in P.with_split(ev.repartition(3)).collect()}
    assert a == b


def test_tree_separates_a_separable_fixture(spark):
    from pyspark.ml.linalg import Vectors

    from rareline.operators.models import fit_decision_tree, score

    # Label is 1 exactly when the first feature exceeds 5; the second is noise.
    rows = [(Vectors.dense([float(i % 11), float((i * 7) % 5)]), 1.0 if i % 11 > 5 else 0.0) for i in range(220)]
    df = spark.createDataFrame(rows, ["features", "label"])
    model = fit_decision_tree(df)
    out = score(model, df).collect()
    assert all(r["predicted"] == int(r["label"]) for r in out)
    assert model.depth <= 5 and model.getImpurity() == "gini" and model.getMaxBins() == 32
