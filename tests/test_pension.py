"""Pension jobs against their SQL statements, plus hand-made small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rareline.operators import joins, prepare, profile
from rareline.operators import sampling
from rareline.plans import pension as PN
from tests.oracle import assert_same_rows

CASES = [
    (PN.client_payroll_right_join, PN.CLIENT_PAYROLL_RIGHT_JOIN_SQL),
    (PN.client_payroll_all_keys_join, PN.CLIENT_PAYROLL_ALL_KEYS_JOIN_SQL),
    (PN.holder_insured_flag, PN.HOLDER_INSURED_FLAG_SQL),
    (PN.death_label, PN.DEATH_LABEL_SQL),
    (PN.pension_mismatch_audit, PN.PENSION_MISMATCH_AUDIT_SQL),
    (PN.joined_table_checks, PN.JOINED_TABLE_CHECKS_SQL),
    (PN.payroll_orphan_rows, PN.PAYROLL_ORPHAN_ROWS_SQL),
    (PN.payroll_duplicate_loads, PN.PAYROLL_DUPLICATE_LOADS_SQL),
    (PN.payroll_late_loads, PN.PAYROLL_LATE_LOADS_SQL),
    (PN.unmarked_payroll_rows, PN.UNMARKED_PAYROLL_ROWS_SQL),
    (PN.client_key_lookup, PN.CLIENT_KEY_LOOKUP_SQL),
    (PN.missing_value_fill, PN.MISSING_VALUE_FILL_SQL),
    (PN.personal_data_drop, PN.PERSONAL_DATA_DROP_SQL),
    (PN.pension_death_rate_by_regime, PN.PENSION_DEATH_RATE_BY_REGIME_SQL),
    (PN.pension_death_rate_by_age_band, PN.PENSION_DEATH_RATE_BY_AGE_BAND_SQL),
    (PN.payroll_class_counts, PN.PAYROLL_CLASS_COUNTS_SQL),
    (PN.payroll_class_weights, PN.PAYROLL_CLASS_WEIGHTS_SQL),
    (PN.joined_completeness_profile, PN.JOINED_COMPLETENESS_PROFILE_SQL),
    (PN.most_complete_columns, PN.MOST_COMPLETE_COLUMNS_SQL),
    (PN.payroll_balanced_samples_stacked, PN.PAYROLL_BALANCED_SAMPLES_STACKED_SQL),
    (PN.sample_overlap_report, PN.SAMPLE_OVERLAP_REPORT_SQL),
    (PN.pension_holder_timeline, PN.PENSION_HOLDER_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_right_join_small_case(spark):
    left = spark.createDataFrame([(1, "x"), (None, "n")], "k long, a string")
    right = spark.createDataFrame([(1, "p"), (2, "q"), (None, "r")], "k long, b string")
    got = sorted(joins.right_join(left, right, "k").collect(), key=lambda r: (r["b"]))
    assert [tuple(r) for r in got] == [(1, "x", "p"), (2, None, "q"), (None, None, "r")]


def test_equality_flag_small_case(spark):
    from rareline.functions.columns import equality_flag

    df = spark.createDataFrame([("a", "a"), ("a", "A"), ("a", None), (None, None)], "l string, r string")
    assert [r[0] for r in df.select(equality_flag("l", "r")).collect()] == [1, 0, 0, 0]


def test_presence_flag_small_case(spark):
    from rareline.functions.columns import presence_flag

    df = spark.createDataFrame([(None,), ("",), ("N",)], "m string")
    assert [r[0] for r in df.select(presence_flag("m")).collect()] == [0, 1, 1]


def test_fill_missing_small_case(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(None, float("nan"), None, None, None, "")], "i int, d double, s string, b boolean, t date, e string"
    )
    r = prepare.fill_missing(df).first()
    assert (r["i"], r["d"], r["s"], r["b"], r["t"], r["e"]) == (0, 0.0, "NONE", None, None, "")
    assert dt  # dates stay null


def test_completeness_small_case(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (4,)], "x int")
    assert profile.completeness_profile(df).first()["completeness"] == 0.75


def test_class_weights_small_case(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "y int")
    w = {r["y"]: r["weight"] for r in profile.class_weights(df, "y").collect()}
    assert abs(w[0] - 2 / 3) < 1e-12 and abs(w[1] - 2.0) < 1e-12


def test_most_complete_needs_five_columns(spark):
    four = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert profile.most_complete(profile.completeness_profile(four)).count() == 0
    eleven = spark.createDataFrame([tuple(range(11))], ", ".join(f"c{i} int" for i in range(11)))
    assert profile.most_complete(profile.completeness_profile(eleven)).count() == 2


def test_drop_columns_ignores_absent_and_case(spark):
    df = spark.createDataFrame([(1, 2, 3)], "A int, b int, c int")
    assert prepare.drop_columns(df, ["a", "zz"]).columns == ["b", "c"]
    with pytest.raises(ValueError):
        prepare.drop_columns(df, ["zz"], strict=True)


def test_lookup_is_exact_text(spark, sf01):
    assert PN.client_key_lookup(spark, sf01, "0000000001").count() == 1
    assert PN.client_key_lookup(spark, sf01, "1").count() == 0


def test_weights_sum_to_rows(spark, sf01):
    w = PN.payroll_class_weights(spark, sf01).collect()
    n = sum(r["n_rows"] for r in w)
    assert abs(sum(r["n_rows"] * r["weight"] for r in w) - n) < 1e-6


def test_right_join_null_keys_spread(spark):
    # Null keys get a salt so they never land in one partition; they still never match.
    left = spark.createDataFrame([(1, "x")], "k long, a string")
    right = spark.createDataFrame([(None, f"r{i}") for i in range(100)] + [(1, "m")], "k long, b string")
    out = joins.right_join(left, right, "k")
    assert out.count() == 101
    assert out.where(F.col("a").isNotNull()).count() == 1


def test_leave_split_never_leaks_a_record(spark, sf01):
    rows = sampling.keyed_split(PN.leave_model_rows(spark, sf01), PN.PAYROLL_KEY, 0.7).groupBy(PN.PAYROLL_KEY).agg(F.countDistinct("split").alias("n")).collect()
    assert rows and all(r["n"] == 1 for r in rows)


def test_leave_explainer_reports_signed_coefficients(spark, sf01):
    rows = PN.pension_leave_explainer(spark, sf01).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert "g_id" not in {r["feature"] for r in rows}
    assert len({r["test_auc"] for r in rows}) == 1


def test_leave_explainer_tells_deaths_apart(spark, data_root):
    rows = PN.pension_leave_explainer(spark, f"{data_root}/sf0.1").collect()
    assert rows[0]["test_auc"] > 0.6
    assert {r["feature"]: r["sign"] for r in rows}["age"] == "+"
