"""Physical plans: filters reach the scan, scans read only the columns a job
needs, top-k lists avoid a global sort and null join keys spread out."""

from __future__ import annotations

import os

import pytest

from rareline.plans import claims as C
from rareline.plans import payments as P
from rareline.plans import pension as PN


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(plan: str, table: str) -> str:
    for line in plan.splitlines():
        if "FileScan" in line and table in line:
            return line[line.index("ReadSchema:"):]
    raise AssertionError(f"no scan of {table}")


def test_filter_reaches_the_scan(spark, sf01):
    plan = plan_text(P.fraud_positive_rows(spark, sf01))
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,1)]" in plan


def test_summaries_read_only_needed_columns(spark, sf01):
    schema = read_schema(plan_text(P.payment_fraud_rate_by_type(spark, sf01)), "payment_txns")
    for needed in ("txn_id", "txn_type", "amount", "is_fraud", "ingest_ts"):
        assert needed in schema
    for unused in ("name_orig", "name_dest", "oldbalance_org", "newbalance_dest", "step"):
        assert unused not in schema


def test_flag_reads_only_keys_and_names(spark, sf01):
    plan = plan_text(PN.holder_insured_flag(spark, sf01))
    clients = read_schema(plan, "pension_clients")
    assert "nombre_titular" in clients and "curp" not in clients and "observaciones" not in clients


def test_top_k_is_not_a_global_sort(spark, sf01):
    plan = plan_text(P.top_destination_accounts(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_null_keys_are_shuffle_keys(spark, sf01):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(PN.client_payroll_right_join(spark, sf01))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(_jk" in plan


def test_samples_come_from_one_scan(spark, sf01):
    plan = plan_text(PN.payroll_balanced_samples_stacked(spark, sf01))
    assert plan.count("FileScan parquet") == 2  # one scan per table, not one per sample


@pytest.mark.parametrize("model", ["logistic", "decision_tree"])
def test_claims_models_beat_chance_on_held_out_claims(spark, data_root, model):
    out = {r["model"]: r for r in C.claims_classifier_comparison(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert out[model]["test_auc"] > 0.6


def test_null_key_records_do_not_meet_in_one_partition(spark):
    from pyspark.sql import functions as F

    from rareline.operators import joins

    owners = spark.range(200).select(F.col("id").alias("k"), F.lit("owner").alias("o"))
    # Made-up records: three in ten have no owner key.
    records = spark.range(6000).select(
        F.when(F.col("id") % 10 < 3, F.lit(None)).otherwise(F.col("id") % 200).cast("long").alias("k"),
        F.col("id").alias("r"),
    )
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.right_join(owners, records, "k")
        per_part = (
            joined.where(F.col("k").isNull())
            .groupBy(F.spark_partition_id().alias("p"))
            .count()
            .collect()
        )
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    counts = [r["count"] for r in per_part]
    assert sum(counts) == 1800
    assert max(counts) < 0.5 * sum(counts)
