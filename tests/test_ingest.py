"""Landing jobs: reruns change nothing, a stopped merge resumes, extracts
copy every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from rareline.plans import ingest as I
from rareline.sources.storage import list_folder
from tests.oracle import assert_same_rows


def test_payments_ingest_matches_sql_and_rerun_changes_nothing(spark, odd_dir, scratch_dir):
    first = I.payments_file_ingest(spark, odd_dir, scratch_dir)
    assert_same_rows(first, odd_dir, I.PAYMENTS_FILE_INGEST_SQL)
    n_clean = spark.read.parquet(f"{scratch_dir}/clean").count()
    n_bad = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    I.payments_file_ingest(spark, odd_dir, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/clean").count() == n_clean
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == n_bad


def test_validation_reasons(spark):
    # Made-up rows, one per kind of defect.
    rows = [
        (1, 5, " transfer", 10.0, 0, 0),
        (2, 5, "BOGUS", 10.0, 0, 0),
        (3, 5, "DEBIT", -1.0, 0, 0),
        (4, 0, "DEBIT", 1.0, 0, 0),
        (5, 5, "DEBIT", 1.0, 2, 0),
        (6, 5, "DEBIT", 1.0, 0, None),
        (7, 5, "DEBIT", None, 0, 0),
    ]
    df = spark.createDataFrame(rows, "txn_id long, step int, txn_type string, amount double, is_fraud int, is_flagged_fraud int")
    good, bad = I.validate_payments(df)
    assert [r["txn_type"] for r in good.collect()] == ["TRANSFER"]
    reasons = {r["txn_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "unknown_type", 3: "bad_amount", 4: "bad_step", 5: "bad_label", 6: "bad_flag", 7: "bad_amount"}


def test_merge_resumes_after_stop(spark, sf01, scratch_dir):
    source = spark.read.parquet(f"{sf01}/pension_payroll.parquet")
    days = sorted(str(r[0]) for r in source.select(F.to_date("carga_dt")).distinct().collect())
    assert I.merge_loads(spark, source, scratch_dir, max_days=7) == 7
    assert I.last_merged_day(spark, scratch_dir) == days[6]
    I.merge_loads(spark, source, scratch_dir)
    assert I.last_merged_day(spark, scratch_dir) == days[-1]
    assert I.merge_loads(spark, source, scratch_dir) == 0
    assert_same_rows(I.merged_view(spark, scratch_dir, source.schema), sf01, I.PAYROLL_INCREMENTAL_MERGE_SQL)


def test_late_rows_of_a_merged_day_and_rows_without_load_time_arrive(spark, scratch_dir):
    # Made-up payroll rows: id, amount, load time.
    schema = "ssid_datos_nomina long, monto_pago double, carga_dt timestamp_ntz"
    at = lambda *rows: spark.createDataFrame([], schema).unionByName(
        spark.createDataFrame(list(rows), "ssid_datos_nomina long, monto_pago double, carga_dt string").withColumn(
            "carga_dt", F.col("carga_dt").cast("timestamp_ntz")
        )
    )
    table = lambda: {r[0]: r[1] for r in I.merged_view(spark, scratch_dir, source.schema).collect()}
    source = at((1, 1.0, "2025-01-02 08:00:00"), (2, 2.0, "2025-01-03 08:00:00"), (3, 3.0, None))
    assert I.merge_loads(spark, source, scratch_dir) == 3
    assert table() == {1: 1.0, 2: 2.0, 3: 3.0}
    more = at((4, 4.0, "2025-01-02 09:00:00"), (1, 9.0, "2025-01-01 08:00:00"), (3, 5.0, "2025-01-02 10:00:00"), (5, 6.0, None))
    assert I.merge_loads(spark, source.unionByName(more), scratch_dir) == 2
    assert table() == {1: 1.0, 2: 2.0, 3: 5.0, 4: 4.0, 5: 6.0}


def test_small_loads_do_not_rewrite_the_table(spark, sf01, scratch_dir):
    source = spark.read.parquet(f"{sf01}/pension_payroll.parquet")
    loaded = lambda year, rows=source: rows.withColumn("carga_dt", F.lit(f"{year}-01-01").cast("timestamp_ntz"))
    snapshots = lambda: list_folder(spark, f"{scratch_dir}/snapshots")
    I.merge_loads(spark, loaded(2029), scratch_dir)
    assert I.merge_loads(spark, loaded(2030, source.where("ssid_datos_nomina % 10 = 0")), scratch_dir) == 1 and not snapshots()
    assert I.merge_loads(spark, loaded(2031), scratch_dir) == 1 and len(snapshots()) == 1
    merged = I.merged_view(spark, scratch_dir, source.schema)
    assert merged.count() == source.select("ssid_datos_nomina").distinct().count() == merged.where("year(carga_dt) = 2031").count()


def test_an_earlier_copy_replaces_a_landed_one(spark, odd_dir, scratch_dir):
    rows = spark.read.parquet(f"{odd_dir}/payment_txns.parquet").where("txn_type = 'PAYMENT' and amount >= 0").limit(1)
    rows = rows.withColumns({"step": F.lit(5), "is_fraud": F.lit(0), "is_flagged_fraud": F.lit(0)})
    copy = lambda amount, at: rows.withColumns({"amount": F.lit(amount), "ingest_ts": F.lit(at).cast("timestamp_ntz")})
    I.land_payments(copy(2.0, "2026-03-02 00:00:00"), scratch_dir)
    assert [r.amount for r in I.land_payments(copy(1.0, "2026-03-01 00:00:00"), scratch_dir).collect()] == [1.0]
    assert [r.amount for r in I.land_payments(copy(2.0, "2026-03-02 00:00:00"), scratch_dir).collect()] == [1.0]


def test_extract_copies_every_row(spark, odd_dir, scratch_dir):
    out = {r["table_name"]: r for r in I.pension_tables_extract(spark, odd_dir, scratch_dir).collect()}
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/pension_payroll"), odd_dir, "SELECT * FROM pension_payroll")
    assert out["pension_payroll"]["n_columns"] == 17 and out["pension_clients"]["n_columns"] == 26


def test_database_reads_need_configured_connection(spark):
    import pytest

    with pytest.raises(ValueError, match="spark.rareline.jdbc.nowhere.url"):
        I.payments_db_read(spark, connection="nowhere")


def test_connection_settings_are_read_from_the_session(spark):
    from rareline.sources import jdbc

    # Made-up connection settings for the test; no database is contacted.
    spark.conf.set("spark.rareline.jdbc.example.url", "jdbc:postgresql://db.invalid:5432/warehouse")
    spark.conf.set("spark.rareline.jdbc.example.user", "reader")
    try:
        url, props = jdbc.connection_from_conf(spark, "example")
    finally:
        spark.conf.unset("spark.rareline.jdbc.example.url")
        spark.conf.unset("spark.rareline.jdbc.example.user")
    assert url.startswith("jdbc:postgresql://") and props == {"user": "reader"}


def test_csv_landing_matches_parquet_landing(spark, odd_dir, scratch_dir):
    import os

    from rareline.plans import claims as C
    from rareline.sources.files import write_csv
    from rareline.sources.tables import CLAIMS, PAYMENTS, load_table

    write_csv(load_table(spark, odd_dir, PAYMENTS), os.path.join(scratch_dir, "payments_csv"))
    write_csv(load_table(spark, odd_dir, CLAIMS), os.path.join(scratch_dir, "claims_csv"))
    pay = I.land_payments(I.read_payments_csv(spark, os.path.join(scratch_dir, "payments_csv")), os.path.join(scratch_dir, "p"))
    assert_same_rows(pay, odd_dir, I.PAYMENTS_FILE_INGEST_SQL)
    cl = C.land_claims(C.read_claims_csv(spark, os.path.join(scratch_dir, "claims_csv")), os.path.join(scratch_dir, "c"))
    assert_same_rows(cl, odd_dir, C.CLAIMS_FILE_INGEST_SQL)
