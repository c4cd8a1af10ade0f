"""Payment summaries against their SQL statements, on a regular table and on
the table with nulls, NaN, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rareline.plans import payments as P
from tests.oracle import assert_same_rows, sql_rows

CASES = [
    (P.payment_fraud_rate_by_type, P.PAYMENT_FRAUD_RATE_BY_TYPE_SQL),
    (P.payment_daily_activity, P.PAYMENT_DAILY_ACTIVITY_SQL),
    (P.payment_balance_mismatch, P.PAYMENT_BALANCE_MISMATCH_SQL),
    (P.top_destination_accounts, P.TOP_DESTINATION_ACCOUNTS_SQL),
    (P.payment_amount_quantiles, P.PAYMENT_AMOUNT_QUANTILES_SQL),
    (P.drained_account_transfers, P.DRAINED_ACCOUNT_TRANSFERS_SQL),
    (P.distinct_payments, P.DISTINCT_PAYMENTS_SQL),
    (P.fraud_positive_rows, P.FRAUD_POSITIVE_ROWS_SQL),
    (P.largest_payments_top20, P.LARGEST_PAYMENTS_TOP20_SQL),
    (P.split_class_counts, P.SPLIT_CLASS_COUNTS_SQL),
    (P.payments_balanced_sample, P.PAYMENTS_BALANCED_SAMPLE_SQL),
    (P.payment_feature_vectors, P.PAYMENT_FEATURE_VECTORS_SQL),
    (P.positional_feature_vectors, P.POSITIONAL_FEATURE_VECTORS_SQL),
    (P.amount_roc_auc_by_type, P.AMOUNT_ROC_AUC_BY_TYPE_SQL),
    (P.payment_fraud_rate_by_hour, P.PAYMENT_FRAUD_RATE_BY_HOUR_SQL),
    (P.payment_account_velocity, P.PAYMENT_ACCOUNT_VELOCITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_type_normalization_law(spark, sf01):
    # Case and surrounding spaces of the type do not change the summary.
    out = {r["txn_type"]: r for r in P.payment_fraud_rate_by_type(spark, sf01).collect()}
    assert set(out) <= set(P.KNOWN_TYPES)


def test_binned_auc_close_to_exact(spark, sf01):
    exact = {r["txn_type"]: r for r in P.amount_roc_auc_by_type(spark, sf01).collect()}
    binned = {r["txn_type"]: r for r in P.amount_binned_roc_auc(spark, sf01).collect()}
    assert exact.keys() == binned.keys()
    for k, e in exact.items():
        b = binned[k]
        assert (b["n_events"], b["n_positive"]) == (e["n_events"], e["n_positive"])
        if e["auc"] is None:
            assert b["auc"] is None
        else:
            assert abs(b["auc"] - e["auc"]) <= 0.01


def test_negated_score_gives_complement(spark):
    from rareline.operators.evaluation import roc_auc

    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.8, 0), (None, 1), (0.3, None)]
    df = spark.createDataFrame(rows, "s double, y int")
    auc = roc_auc(df, "s", "y").first()["auc"]
    neg = roc_auc(df, -F.col("s"), "y").first()["auc"]
    assert abs(auc + neg - 1.0) < 1e-12
    # Hand count over 2 positives x 3 negatives: 0.4 beats 0.1, ties 0.4 (half);
    # 0.8 beats 0.1 and 0.4, ties 0.8 (half): (1.5 + 2.5) / 6.
    assert abs(auc - 4.0 / 6.0) < 1e-12


def test_auc_small_case(spark):
    from rareline.operators.evaluation import roc_auc

    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert abs(roc_auc(df, "s", "y").first()["auc"] - 0.875) < 1e-12


def test_auc_one_class_is_null(spark):
    from rareline.operators.evaluation import roc_auc

    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "s double, y int")
    assert roc_auc(df, "s", "y").first()["auc"] is None


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    cols, rows = sql_rows(
        odd_dir,
        "WITH e AS (SELECT * FROM payment_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1) "
        "SELECT upper(trim(txn_type)) t, list_sort(list(amount)) a FROM e GROUP BY 1",
    )
    sorted_amounts = {t: a for t, a in rows}
    for r in P.payment_amount_quantiles(spark, odd_dir).collect():
        a = sorted_amounts[r["txn_type"]]
        n = len(a)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(a) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.001 * n, 0.5)


def test_approx_distinct_within_five_percent(spark, sf01):
    cols, rows = sql_rows(
        sf01,
        "SELECT upper(trim(txn_type)), count(*), count(DISTINCT name_orig), count(DISTINCT name_dest) FROM payment_txns GROUP BY 1",
    )
    exact = {r[0]: r[1:] for r in rows}
    for r in P.approx_distinct_accounts(spark, sf01).collect():
        n, o, d = exact[r["txn_type"]]
        assert r["n_rows"] == n
        assert abs(r["orig_accounts"] - o) <= 0.05 * o
        assert abs(r["dest_accounts"] - d) <= 0.05 * max(d, 1)


def test_positional_rejects_text(spark):
    from rareline.operators.features import positional_long_form

    df = spark.createDataFrame([(1, 2.0, "x", 1)], "k long, a double, b string, y int")
    with pytest.raises(TypeError):
        positional_long_form(df, "k")


def test_auc_of_no_rows_is_empty(spark):
    from rareline.operators.evaluation import roc_auc, roc_auc_binned

    df = spark.createDataFrame([("a", None, 1), ("a", 0.5, None)], "g string, s double, y int")
    # Per group: no rows. Without groups: one row with no events and no AUC.
    assert roc_auc(df, "s", "y", by=["g"]).count() == 0
    assert roc_auc_binned(df, "s", "y", by=["g"]).count() == 0
    for job in (roc_auc, roc_auc_binned):
        row = job(df, "s", "y").collect()
        assert [(r["n_events"], r["n_positive"], r["auc"]) for r in row] == [(0, 0, None)]
