"""The general pipelines: on the source tables, and on small made-up ones with
columns of other names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rareline.operators import models, reports
from rareline.plans import claims as C
from rareline.plans import general as G
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_training_set_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(G.two_table_training_set(spark, folder), folder, G.TWO_TABLE_TRAINING_SET_SQL)


def test_classifier_on_both_tables(spark, sf01):
    rows = G.any_table_classifier(spark, sf01).collect()
    tables = {t.table: sorted((r for r in rows if r.table_name == t.table), key=lambda r: r.position) for t in G.TARGETS}
    payments, claims = tables["payment_txns"], tables["insurance_claims"]
    assert [r.feature for r in payments][:3] == ["txn_type", "step", "amount"]
    # The claims have the features of the named claims model.
    assert [r.feature for r in claims] == C.CATEGORY_COLUMNS + C.NUMERIC_COLUMNS
    expected = {r.feature: r.coefficient for r in C.claims_logistic_coefficients(spark, sf01).collect()}
    assert {r.feature: r.coefficient for r in claims} == pytest.approx(expected, rel=1e-3, abs=1e-6)
    assert payments[0].test_auc > 0.7 and len({(r.n_train, r.n_test, r.test_auc) for r in payments}) == 1


def test_coefficients_without_names_are_called_by_position(spark):
    from pyspark.ml.functions import array_to_vector

    rows = spark.range(200).select(F.array((F.col("id") % 10).cast("double"), -(F.col("id") % 7).cast("double"), F.lit(1.0)).alias("x"), (F.col("id") % 10 > 4).cast("double").alias("label"))
    model = models.fit_logistic(rows.select(array_to_vector("x").alias("features"), "label"))
    table = models.coefficient_table(spark, model).where("position >= 0")
    assert [r.feature for r in table.orderBy("position").collect()] == ["0", "1", "2"]
    ranked = reports.signed_coefficients(table).orderBy("rank").collect()
    assert ranked[0].feature == "0" and ranked[0].sign == "+" and "2" not in {r.feature for r in ranked}
    with pytest.raises(ValueError):
        models.coefficient_table(spark, model, ["a"])
