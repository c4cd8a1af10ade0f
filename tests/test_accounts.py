"""Account histories, rings and cash-out chains: against SQL, and on rows made
up for the tests with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rareline.operators.graph import components
from rareline.operators.history import earlier_totals
from rareline.plans import accounts as A
from tests.oracle import assert_same_rows

CASES = [
    (A.payment_reputation_features, A.PAYMENT_REPUTATION_FEATURES_SQL),
    (A.transfer_account_rings, A.TRANSFER_ACCOUNT_RINGS_SQL),
    (A.transfer_cashout_chains, A.TRANSFER_CASHOUT_CHAINS_SQL),
    (A.stolen_money_trail, A.STOLEN_MONEY_TRAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _payments(spark, folder, rows):
    """Lands (txn_id, step, type, payer, receiver, amount, is_fraud) as payments."""
    schema = "txn_id long, step int, txn_type string, name_orig string, name_dest string, amount double, is_fraud int"
    table = spark.createDataFrame(rows, schema).withColumn("ingest_ts", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    table.write.parquet(f"{folder}/payment_txns.parquet")
    return folder


def test_reputation_by_hand(spark, scratch_dir):
    rows = [
        (1, 5, "TRANSFER", "C1", "C2", 10.0, 1),
        (2, 5, "TRANSFER", "C1", "C2", 20.0, 0),  # the same step: the two do not see each other
        (3, 400, "PAYMENT", "C1", "C2", 5.0, 0),
        (4, 401, "PAYMENT", "C3", "C2", 7.0, 0),
        (5, 402, "PAYMENT", "C1", None, 1.0, 0),
    ]
    got = A.payment_reputation_features(spark, _payments(spark, scratch_dir, rows)).orderBy("txn_id").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, 0.0, 0, 0.0, 0, None, 1, 1),
        (2, 0, 0.0, 0, 0.0, 0, None, 1, 0),
        (3, 2, 30.0, 2, 30.0, 1, 0.5, 0, 0),
        (4, 0, 0.0, 3, 35.0, 1, 1 / 3, 1, 0),
        (5, 3, 35.0, None, None, None, None, None, 0),
    ]


def test_later_events_change_no_reputation(spark, sf01):
    events = spark.read.parquet(f"{sf01}/payment_txns.parquet").dropDuplicates(["txn_id"]).where("amount < 1e300")
    features = lambda rows: {r.txn_id: tuple(r) for r in A.reputation_features(rows).collect()}
    early, whole = features(events.where("step <= 300")), features(events)
    assert early and all(whole[i][1:5] == pytest.approx(r[1:5]) and whole[i][5:] == r[5:] for i, r in early.items())


def test_stretches_do_not_change_totals(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("k"), (F.col("id") % 97 - 20).alias("t"))
    totals = lambda stretch: {tuple(r) for r in earlier_totals(rows, ["k"], "t", {"n": F.count(F.lit(1))}, stretch).collect()}
    expected = {(k, t, sum(1 for i in range(3000) if i % 3 == k and i % 97 - 20 < t)) for k in range(3) for t in range(-20, 77)}
    assert totals(1) == totals(10) == totals(1000) == expected


def test_long_chains_and_busy_accounts_are_one_ring(spark, scratch_dir):
    chain = [(i, 1, " transfer", f"C{i:05d}", f"C{i + 1:05d}", 1.0, 0) for i in range(300)]
    busy = [(1000 + i, 2, "TRANSFER", f"D{i:05d}", "D99999", 2.0, i % 2) for i in range(2000)]
    others = [(5000, 3, "TRANSFER", "E1", "E1", 3.0, 0), (5001, 3, "PAYMENT", "C00000", "E1", 4.0, 0), (5002, 3, "TRANSFER", "E2", None, 5.0, 0)]
    folder = _payments(spark, scratch_dir, chain + busy + others)
    got = A.transfer_account_rings(spark, folder, f"{scratch_dir}/rings").collect()
    assert sorted(map(tuple, got)) == [("C00000", 301, 300, 300.0, 0), ("D00000", 2001, 2000, 4000.0, 1000), ("E1", 1, 1, 3.0, 0)]
    landed = spark.read.parquet(f"{scratch_dir}/rings")
    assert landed.count() == landed.select("account").distinct().count() == 301 + 2001 + 1


def test_components_of_nothing(spark):
    assert components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_chains_by_hand(spark, scratch_dir):
    rows = [
        (1, 10, "TRANSFER", "C1", "C2", 100.0, 0),
        (2, 10, "CASH_OUT", "C2", "M1", 1.0, 1),  # the same step does not count
        (3, 34, "CASH_OUT", "C2", "M1", 2.0, 0),
        (5, 34, "CASH_OUT", "C2", "M1", 4.0, 1),
        (4, 35, "CASH_OUT", "C2", "M1", 3.0, 1),
        (6, 9, "TRANSFER", "C3", "C2", 50.0, 0),  # one step later in its reach: the cash-out at 10
        (7, 10, "TRANSFER", "C1", "C4", 70.0, 1),
        (8, 35, "CASH_OUT", "C4", "M1", 70.0, 1),  # 25 steps later
        (9, 33, "TRANSFER", "C5", "C2", 60.0, 1),
    ]
    got = A.transfer_cashout_chains(spark, _payments(spark, scratch_dir, rows)).collect()
    assert sorted(map(tuple, got)) == [
        (1, 3, "C1", "C2", 24, 100.0, 2.0, 0),
        (6, 2, "C3", "C2", 1, 50.0, 1.0, 1),
        (9, 3, "C5", "C2", 1, 60.0, 2.0, 1),
    ]


def test_trail_by_hand(spark, scratch_dir):
    rows = [
        (1, 5, "TRANSFER", "C1", "C2", 100.0, 1),
        (2, 5, "PAYMENT", "C2", "M1", 999.0, 0),  # the same step passes nothing on
        (3, 6, "PAYMENT", "C2", "M1", 30.0, 0),
        (4, 7, "TRANSFER", "C2", "C3", 10.0, 0),
        (5, 7, "TRANSFER", "C9", "C2", 50.0, 1),  # after it, C2 pays nothing
        (6, 8, "CASH_OUT", "C3", None, 5.0, 0),
        (7, 8, "CASH_OUT", "C3", "C1", 0.0, 0),
    ]
    got = A.stolen_money_trail(spark, _payments(spark, scratch_dir, rows)).collect()
    assert {r.account: tuple(r)[1:] for r in got} == {
        "C2": (0, 150.0, 50.0), "M1": (1, 75.0, 75.0), "C3": (1, 25.0, 0.0), None: (2, 25.0, 25.0),
    }


def test_all_stolen_money_rests_somewhere(spark, sf01):
    events = spark.read.parquet(f"{sf01}/payment_txns.parquet").dropDuplicates(["txn_id"]).where("amount > 0 and amount < 1e300")
    stolen = events.where("is_fraud = 1").agg(F.sum("amount")).first()[0]
    assert A.money_trail(events).agg(F.sum("resting_amount")).first()[0] == pytest.approx(stolen)
