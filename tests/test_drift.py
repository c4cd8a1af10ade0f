"""Model drift on payments made up for the tests, with shifts known by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rareline.operators.evaluation import score_shift
from rareline.plans.payments import model_drift


def test_shift_is_the_largest_gap_between_the_distributions(spark):
    rows = [("a", x / 10, False) for x in range(10)] + [("a", x / 10 + 0.3, True) for x in range(10)]
    rows += [("same", x, later) for x in (0.1, 0.5, 0.5) for later in (False, True)]
    rows += [("apart", 0.1, False), ("apart", 0.9, True), ("one", 0.4, True), (None, 0.2, False), (None, 0.2, True), ("a", None, True)]
    found = score_shift(spark.createDataFrame(rows, "kind string, score double, later boolean"), "score", "later", ["kind"])
    found = {r.kind: None if r.score_shift is None else round(r.score_shift, 9) for r in found.collect()}
    assert found == {"a": 0.3, "same": 0.0, "apart": 1.0, "one": None, None: 0.0}


def _payments(spark, rows):
    found = spark.createDataFrame(rows, "txn_id long, txn_type string, amount double, is_fraud int, ingest_ts string")
    zero = F.lit(0.0)
    balances = {c: zero for c in ("oldbalance_org", "newbalance_orig", "oldbalance_dest", "newbalance_dest", "is_flagged_fraud")}
    return found.withColumns(balances | {"ingest_ts": F.col("ingest_ts").cast("timestamp_ntz")})


def test_larger_amounts_and_more_frauds_ask_for_a_refit(spark, scratch_dir):
    before, after = "2026-03-16 23:59:59", "2026-03-17 00:00:00"
    rows = [(i, "TRANSFER", float(i % 50), int(i % 50 > 44), before) for i in range(100)]
    rows += [(200 + i, " transfer", 100.0 + i, i % 2, after) for i in range(50)]
    rows += [(300 + i, "DEBIT", float(i % 50), 0, before if i < 50 else after) for i in range(100)]
    events, path = _payments(spark, rows), os.path.join(scratch_dir, "model")
    found = {r.txn_type: r for r in model_drift(events, path).collect()}
    assert tuple(found["TRANSFER"])[1:] == (100, 50, 0.1, 0.5, 1.0, True)
    assert tuple(found["DEBIT"])[1:] == (50, 50, 0.0, 0.0, 0.0, False)
    assert found["ALL"].n_baseline == 150 and found["ALL"].n_current == 100 and found["ALL"].needs_refit
    # The kept model serves the next comparison.
    again = {r.txn_type: r for r in model_drift(events.where("txn_type = 'DEBIT'"), path).collect()}
    assert again["DEBIT"] == found["DEBIT"]


def test_no_frauds_before_the_cut_leave_the_shift_unknown(spark, scratch_dir):
    rows = [(1, "DEBIT", 1.0, 0, "2026-03-01 00:00:00"), (2, "DEBIT", 9.0, 0, "2026-03-20 00:00:00")]
    found = model_drift(_payments(spark, rows), os.path.join(scratch_dir, "model")).collect()
    assert {(r.txn_type, r.score_shift, r.needs_refit) for r in found} == {("DEBIT", None, False), ("ALL", None, False)}
