"""Payroll histories: against SQL, and on rows made up for the tests with
results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rareline.plans import payroll as R
from tests.oracle import assert_same_rows

CASES = [
    (R.payroll_sliding_windows, R.PAYROLL_SLIDING_WINDOWS_SQL),
    (R.payroll_holder_recovery, R.PAYROLL_HOLDER_RECOVERY_SQL),
    (R.pension_payments_after_death, R.PENSION_PAYMENTS_AFTER_DEATH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _day(text):
    return dt.date.fromisoformat(text)


def _month_rows(spark, rows):
    data = [(h, _day(d), float(m), x) for h, d, m, x in rows]
    return spark.createDataFrame(data, "hsid_pensiones_cliente long, fecha_movimiento date, monto_pago double, muerto string")


def test_windows_by_hand(spark):
    rows = [
        (1, "2025-11-03", 10, None), (1, "2025-11-28", 5, None), (1, "2026-01-15", 7, None), (1, "2026-02-10", 1, ""),
        (1, "2026-03-10", 1, None), (2, "2026-02-02", 3, None), (2, "2026-03-02", 4, None), (2, "2026-04-01", 4, None),
        (None, "2026-04-30", 9, "S"), (3, "2025-12-01", 2, "N"), (4, "2026-01-01", 6, None), (4, "2026-03-09", 6, "S"),
    ]
    got = {tuple(r) for r in R.sliding_windows(_month_rows(spark, rows)).collect()}
    assert got == {
        (1, _day("2025-11-01"), 2, 15.0, 1, 0),
        (1, _day("2026-01-01"), 3, 22.0, 2, 1),  # an empty marker records the death in February
        (2, _day("2026-02-01"), 1, 3.0, 1, 0),
        (2, _day("2026-03-01"), 2, 7.0, 2, 0),
        (4, _day("2026-01-01"), 1, 6.0, 1, 0),  # the death comes two months later
    }


def test_later_months_change_only_the_label(spark, sf01):
    rows = R.payroll_once(spark, sf01, ["hsid_pensiones_cliente", "fecha_movimiento", "monto_pago", "muerto"])
    middle = rows.agg(F.expr("percentile(unix_date(fecha_movimiento), 0.5)")).first()[0]
    windows = lambda part: {tuple(r)[:2]: tuple(r)[2:5] for r in R.sliding_windows(part).collect()}
    early, whole = windows(rows.where(F.unix_date("fecha_movimiento") < int(middle))), windows(rows)
    assert early and all(whole[k] == pytest.approx(v) for k, v in early.items())


def test_class_counts_are_landed(spark, sf01, scratch_dir):
    windows = R.payroll_sliding_windows(spark, sf01, f"{scratch_dir}/out")
    counts = spark.read.parquet(f"{scratch_dir}/out/class_counts")
    total = counts.agg(F.sum("n_no_death"), F.sum("n_death")).first()
    assert tuple(total) == (windows.where("death_next = 0").count(), windows.where("death_next = 1").count())


def test_recovery_by_hand(spark):
    holders = [(1, "0007", "A"), (2, "0008", "B"), (3, "0008", "C"), (4, "7", "D")]
    rows = [(10, 1, "0008", "A"), (11, None, "0007", "A"), (12, 99, "0007", "Z"), (13, 98, "0008", "B"), (14, None, "07", "A"), (15, None, None, None)]
    got = R.recovered_holders(
        spark.createDataFrame(rows, "ssid_datos_nomina long, hsid_pensiones_cliente long, numero_cliente_id string, poliza_id string"),
        spark.createDataFrame(holders, "hsid_pensiones_cliente long, cliente_id string, poliza string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (11, None, "recovered", 1, 1), (12, 99, "recovered", 1, 0), (13, 98, "ambiguous", None, None),
        (14, None, "unknown", None, None), (15, None, "unknown", None, None),
    ]


def test_recovery_lands_every_row_once(spark, sf01, scratch_dir):
    found = R.payroll_holder_recovery(spark, sf01, f"{scratch_dir}/out")
    filled, aside = (spark.read.parquet(f"{scratch_dir}/out/{t}") for t in ("payroll", "set_aside"))
    before = R.payroll_once(spark, sf01)
    assert filled.count() + aside.count() == before.count()
    assert aside.count() == found.where("status != 'recovered'").count() and filled.columns == before.columns
    # Rows that had a holder are as they were.
    ids = found.select("ssid_datos_nomina")
    same = filled.join(ids, "ssid_datos_nomina", "left_anti").exceptAll(before.join(ids, "ssid_datos_nomina", "left_anti").select(filled.columns))
    assert same.isEmpty()


def test_payments_after_death_by_hand(spark):
    row = lambda i, client, moved, marker, left, loaded: (i, client, 10.0, _day(moved), marker, left and _day(left), dt.datetime.fromisoformat(loaded))
    rows = [
        row(1, "01", "2026-03-01", "S", "2026-02-10", "2026-03-05T10:00:00"),  # records the death and pays after it
        row(2, "01", "2026-02-10", None, None, "2026-02-11T00:00:00"),  # the same day
        row(3, "01", "2026-03-05", None, None, "2026-03-06T00:00:00"),
        row(4, "01", "2026-03-06", None, None, "2026-03-07T00:00:00"),
        row(5, "1", "2026-05-01", None, None, "2026-05-02T00:00:00"),  # another pensioner
        row(6, "1", "2026-01-01", "S", None, "2026-05-02T00:00:00"),  # no leave day
    ]
    schema = "ssid_datos_nomina long, numero_cliente_id string, monto_pago double, fecha_movimiento date, muerto string, fecha_baja date, carga_dt timestamp_ntz"
    late = R.payments_after_death(spark.createDataFrame(rows, schema)).select("ssid_datos_nomina", "death_day", "known_day", "known")
    assert sorted(map(tuple, late.collect())) == [(i, _day("2026-02-10"), _day("2026-03-05"), i == 4) for i in (1, 3, 4)]
