"""Stream jobs: the final state equals the batch result over distinct
events, survives a restart between loads, and a replayed batch changes
nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rareline.sources.tables import PAYMENTS, PAYROLL, load_table
from rareline.streaming import payments as S
from rareline.streaming import pension as SP
from rareline.streaming.batches import run_to_end
from tests.oracle import assert_same_rows

EVENTS = "WITH e AS (SELECT * FROM payment_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1)"


def land(df, order_col, landing, n, parts):
    """Writes the given slices of ``df`` (by ranges of ``order_col``) into
    ``landing``, one file per slice, in order."""
    key = F.unix_micros(F.col(order_col).cast("timestamp"))
    cuts = df.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 100000)).first()[0]
    s = F.lit(0)
    for c in cuts:
        s = s + F.when(key > F.lit(c), 1).otherwise(0)
    tagged = df.withColumn("_s", s)
    for i in parts:
        tagged.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(landing)


def test_stream_jobs_restart_and_replay(spark, odd_dir, scratch_dir):
    rows = load_table(spark, odd_dir, PAYMENTS)
    landing = os.path.join(scratch_dir, "landing")
    jobs = {
        "ingest": S.EventIngest(os.path.join(scratch_dir, "ingest")),
        "hourly": S.HourlyFraud(os.path.join(scratch_dir, "hourly")),
        "accounts": S.AccountTotals(os.path.join(scratch_dir, "accounts")),
        "alerts": S.LargeTransferAlerts(os.path.join(scratch_dir, "alerts")),
    }
    checkpoints = {k: os.path.join(scratch_dir, f"ck-{k}") for k in jobs}
    def run_all():
        for k, job in jobs.items():
            run_to_end(job.transform(S.payment_stream(spark, landing)), job, checkpoints[k])

    land(rows, "ingest_ts", landing, 6, range(0, 3))
    run_all()
    # Restart: more files arrive, the same checkpoints (progress and state) resume.
    land(rows, "ingest_ts", landing, 6, range(3, 6))
    run_all()
    # Replay of a committed batch (as after a crash before the commit mark).
    first_files = spark.read.parquet(landing)
    jobs["hourly"](jobs["hourly"].transform(first_files.limit(500)), 0)
    jobs["alerts"](jobs["alerts"].transform(first_files.limit(500)), 0)

    assert_same_rows(jobs["ingest"].view(spark), odd_dir, f"{EVENTS} SELECT * FROM e")
    assert_same_rows(
        jobs["hourly"].view(spark),
        odd_dir,
        f"{EVENTS} SELECT step, count(*)::BIGINT AS n_events, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud, "
        "sum(amount) AS total_amount FROM e GROUP BY 1",
    )
    assert_same_rows(
        jobs["accounts"].view(spark),
        odd_dir,
        f"{EVENTS} SELECT name_orig, count(*)::BIGINT AS n_events, sum(amount) AS total_amount, "
        "count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud, max(step) AS last_step FROM e GROUP BY 1",
    )
    assert_same_rows(
        jobs["alerts"].view(spark),
        odd_dir,
        f"{EVENTS} SELECT txn_id, step, name_orig, name_dest, amount, ingest_ts AS alert_ts FROM e "
        "WHERE upper(trim(txn_type)) = 'TRANSFER' AND amount > 200000",
    )


def test_account_totals_are_merged_when_changes_have_grown(spark, sf001, scratch_dir):
    rows = load_table(spark, sf001, PAYMENTS)
    landing, job = os.path.join(scratch_dir, "landing"), S.AccountTotals(os.path.join(scratch_dir, "out"))
    land(rows, "ingest_ts", landing, 8, range(8))
    stream = job.transform(S.payment_stream(spark, landing, files_per_batch=1))
    run_to_end(stream, job, os.path.join(scratch_dir, "ck"))
    versions = job.totals.batches(spark)
    assert versions[0] == 0 and 1 < len(versions) < 8 == len(job.changes.batches(spark))
    # A version is whole: it equals the totals of all changes up to it.
    part = job.changes.read(spark).where(F.col("batch_id") <= versions[-1]).groupBy("name_orig").agg(F.sum("n_events"))
    totals = job.totals.read(spark).where(F.col("batch_id") == versions[-1]).select("name_orig", "n_events")
    assert totals.exceptAll(part).isEmpty() and part.exceptAll(totals).isEmpty()
    assert_same_rows(
        job.view(spark),
        sf001,
        f"{EVENTS} SELECT name_orig, count(*)::BIGINT AS n_events, sum(amount) AS total_amount, "
        "count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud, max(step) AS last_step FROM e GROUP BY 1",
    )


def test_death_events_stream(spark, odd_dir, scratch_dir):
    rows = load_table(spark, odd_dir, PAYROLL)
    landing = os.path.join(scratch_dir, "landing")
    land(rows, "carga_dt", landing, 4, range(4))
    job = SP.DeathEvents(os.path.join(scratch_dir, "out"))
    run_to_end(job.transform(SP.file_stream(spark, landing, SP.PAYROLL_SCHEMA)), job, os.path.join(scratch_dir, "ck"))
    assert_same_rows(
        job.view(spark),
        odd_dir,
        "SELECT ssid_datos_nomina, hsid_pensiones_cliente, fecha_baja, carga_dt AS first_load FROM pension_payroll "
        "WHERE muerto IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ssid_datos_nomina ORDER BY carga_dt) = 1",
    )


def test_continuous_stream_drains_landed_files(spark, sf001, scratch_dir):
    from rareline.streaming.batches import start_stream

    rows = load_table(spark, sf001, PAYMENTS)
    landing = os.path.join(scratch_dir, "landing")
    land(rows, "ingest_ts", landing, 3, range(3))
    job = S.HourlyFraud(os.path.join(scratch_dir, "out"))
    query = start_stream(job.transform(S.payment_stream(spark, landing)), job, os.path.join(scratch_dir, "ck"), "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.view(spark),
        sf001,
        f"{EVENTS} SELECT step, count(*)::BIGINT AS n_events, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud, "
        "sum(amount) AS total_amount FROM e GROUP BY 1",
    )
