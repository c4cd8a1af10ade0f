"""Claims jobs against SQL statements, closed forms and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareline.plans import claims as C
from tests.oracle import assert_same_rows, sql_rows

CASES = [
    (C.claims_date_text_cast, C.CLAIMS_DATE_TEXT_CAST_SQL),
    (C.claims_imbalance_report, C.CLAIMS_IMBALANCE_REPORT_SQL),
    (C.claims_completeness_profile, C.CLAIMS_COMPLETENESS_PROFILE_SQL),
    (C.claims_fraud_rate_by_severity, C.CLAIMS_FRAUD_RATE_BY_SEVERITY_SQL),
    (C.claims_amount_consistency, C.CLAIMS_AMOUNT_CONSISTENCY_SQL),
    (C.claims_bound_after_incident, C.CLAIMS_BOUND_AFTER_INCIDENT_SQL),
    (C.feature_column_roles, C.FEATURE_COLUMN_ROLES_SQL),
    (C.keyed_train_test_split, C.KEYED_TRAIN_TEST_SPLIT_SQL),
    (C.category_index_dictionary, C.CATEGORY_INDEX_DICTIONARY_SQL),
    (C.label_index_map, C.LABEL_INDEX_MAP_SQL),
    (C.claims_category_fraud_rates, C.CLAIMS_CATEGORY_FRAUD_RATES_SQL),
    (C.claims_file_ingest, C.CLAIMS_FILE_INGEST_SQL),
    (C.claims_mixed_feature_vectors, C.CLAIMS_MIXED_FEATURE_VECTORS_SQL),
    (C.claims_category_information_value, C.CLAIMS_CATEGORY_INFORMATION_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_feature_roles_match_constants(spark, sf01):
    cats, nums = C.feature_roles(C.claim_rows(spark, sf01))
    assert cats == C.CATEGORY_COLUMNS and nums == C.NUMERIC_COLUMNS


def test_index_small_case(spark):
    from rareline.operators.features import category_dictionary

    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("d",)], "x string")
    codes = {r["value"]: r["code"] for r in category_dictionary(df, ["x"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2, "d": 3}


def test_label_map_small_case(spark):
    from rareline.operators.features import label_index_map

    df = spark.createDataFrame([("1",), ("1",), ("1",), ("0",), ("0",)], "y string")
    m = {r["value"]: r["freq_label"] for r in label_index_map(df, "y", "1").collect()}
    assert m == {"1": 0.0, "0": 1.0}


def test_encoder_codes_equal_dictionary(spark, sf01):
    # The model encoder and the dictionary job must agree on every code.
    raw = C.claim_rows(spark, sf01)
    cats, nums = C.feature_roles(raw)
    from rareline.operators.features import fit_encoder

    enc = fit_encoder(raw, cats, nums)
    indexer = enc.stages[1]
    dictionary = {(r["column_name"], r["value"]): r["code"] for r in C.category_index_dictionary(spark, sf01).collect()}
    for col, labels in zip(cats, indexer.labelsArray):
        for code, value in enumerate(labels):
            assert dictionary[(col, value)] == code


def test_classifier_comparison_counts(spark, sf01):
    out = {r["model"]: r for r in C.claims_classifier_comparison(spark, sf01).collect()}
    assert set(out) == {"logistic", "naive_bayes", "decision_tree"}
    _, rows = sql_rows(
        sf01,
        f"WITH v AS ({C._VALID_SQL}) SELECT count(*) FILTER (WHERE {C.uniform_sql('split', 'policy_number')} < 0.7), "
        f"count(*) FILTER (WHERE {C.uniform_sql('split', 'policy_number')} >= 0.7), "
        f"count(*) FILTER (WHERE {C.uniform_sql('split', 'policy_number')} >= 0.7 AND fraud_reported = 'Y') FROM v",
    )
    n_train, n_test, n_pos = rows[0]
    for r in out.values():
        assert (r["n_train"], r["n_test"], r["n_test_positive"]) == (n_train, n_test, n_pos)
        assert 0.0 <= r["test_auc"] <= 1.0


def test_naive_bayes_closed_form(spark, sf01):
    m = C.claims_models(spark, sf01)
    try:
        cols = m.nonnegative_columns()
        assert "_num_capital_loss" not in cols
        train = m.train.select(*cols, "label").toPandas()
        test = m.test.select(C.KEY, *cols).toPandas()
    finally:
        m.close()
    x = train[cols].to_numpy(dtype=float)
    y = train["label"].to_numpy()
    d = x.shape[1]
    log_prior = np.log([(np.sum(y == c) + 1) / (len(y) + 2) for c in (0, 1)])
    theta = []
    for c in (0, 1):
        s = x[y == c].sum(axis=0)
        theta.append(np.log((s + 1) / (s.sum() + d)))
    xt = test[cols].to_numpy(dtype=float)
    joint = np.stack([log_prior[c] + xt @ theta[c] for c in (0, 1)], axis=1)
    p1 = np.exp(-np.logaddexp(0.0, joint[:, 0] - joint[:, 1]))
    expected = dict(zip(test[C.KEY], p1))
    got = {r[C.KEY]: r for r in C.claims_naive_bayes(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for k, p in expected.items():
        assert math.isclose(got[k]["p_fraud"], p, rel_tol=1e-6, abs_tol=1e-9)
        assert got[k]["prediction"] == (1 if p > 10 * (1 - p) else 0)


def test_naive_bayes_small_case(spark):
    from pyspark.ml.linalg import Vectors

    from rareline.operators.models import fit_naive_bayes, score

    rows = [(Vectors.dense([3.0, 1.0]), 0.0), (Vectors.dense([4.0, 0.0]), 0.0), (Vectors.dense([2.0, 2.0]), 0.0), (Vectors.dense([1.0, 3.0]), 1.0)]
    df = spark.createDataFrame(rows, ["features", "label"])
    model = fit_naive_bayes(df)
    assert np.allclose(np.exp(model.pi.toArray()), [2 / 3, 1 / 3])
    out = score(model, spark.createDataFrame([(Vectors.dense([1.0, 3.0]),)], ["features"])).first()
    assert abs(out["p_positive"] - 0.7477) < 1e-3
    assert out["predicted"] == 0


def test_decision_tree_scores_every_test_claim(spark, sf01):
    out = C.claims_decision_tree(spark, sf01)
    rows = out.collect()
    assert rows and all(0.0 <= r["p_fraud"] <= 1.0 for r in rows)
    assert len({r[C.KEY] for r in rows}) == len(rows)


def test_side_by_side_layout(spark, sf01):
    coefs = C.claims_logistic_coefficients(spark, sf01).collect()
    pos = sorted([r for r in coefs if r["coefficient"] > 0], key=lambda r: -r["coefficient"])
    neg = sorted([r for r in coefs if r["coefficient"] < 0], key=lambda r: r["coefficient"])
    out = sorted(C.claims_coefficients_side_by_side(spark, sf01).collect(), key=lambda r: r["rank"])
    assert len(out) == max(len(pos), len(neg))
    for i, r in enumerate(out):
        if i < len(pos):
            assert r["pos_id"] == i + 1 and r["pos_feature"] == pos[i]["feature"].replace("_", " ")
        else:
            assert r["pos_id"] is None and r["pos_feature"] is None
        if i < len(neg):
            assert r["neg_id"] == len(pos) + i + 1 and abs(r["neg_coeff"] + neg[i]["coefficient"]) < 1e-12
        else:
            assert r["neg_feature"] is None


def test_weighted_logistic_rows(spark, sf01):
    rows = C.claims_weighted_logistic(spark, sf01).collect()
    assert sorted(r["position"] for r in rows) == list(range(-1, 33))
    aucs = {r["test_auc"] for r in rows}
    assert len(aucs) == 1 and 0.0 <= aucs.pop() <= 1.0


def test_ingest_quarantines_bad_labels(spark, odd_dir, scratch_dir):
    C.claims_file_ingest(spark, odd_dir, scratch_dir)
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert bad.count() > 0
    assert bad.where(F.col("fraud_reported").isin("Y", "N")).count() == 0


def test_training_weights_sum_to_training_rows(spark, sf01):
    from rareline.operators import profile

    m = C.claims_models(spark, sf01)
    try:
        weighted = profile.with_class_weights(m.train, "label", "weight")
        row = weighted.agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).first()
    finally:
        m.close()
    assert abs(row["w"] - row["n"]) < 1e-9
