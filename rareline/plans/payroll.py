"""Jobs that read the payroll as histories: windows per holder, holders of rows
that lost theirs, and payments after a death.

A payroll row is one ``ssid_datos_nomina``; copies loaded again count once. A row
records a death when its marker ``muerto`` is not null, whatever its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareline.functions.columns import equality_flag
from rareline.operators import dedup, joins
from rareline.plans.pension import DEATH_MARKER, HOLDER_KEY, PAYROLL_KEY, clients, payroll
from rareline.sources.storage import landed, materialize, output_dir

# Each payroll row once, used by the SQL statements below.
_ROWS_CTE = """p AS (
  SELECT * FROM pension_payroll QUALIFY row_number() OVER (PARTITION BY ssid_datos_nomina ORDER BY carga_dt) = 1
)"""


def payroll_once(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Each payroll row once, with ``columns`` (default: all)."""
    return dedup.earliest_copy(payroll(spark, folder), PAYROLL_KEY, "carga_dt", columns)


def sliding_windows(rows: DataFrame, months: int = 3) -> DataFrame:
    """Windows of ``months`` calendar months per holder, labelled by whether a
    death is first recorded in the month after.

    One row per holder and month in which the holder has a row, as long as the
    month comes before the holder's first recorded death and before the table's
    latest month, whose next month is unknown. Rows are summed per holder and
    month first, so a holder with many rows is one row a month."""
    month = F.trunc("fecha_movimiento", "month")
    per_month = rows.dropna(subset=[HOLDER_KEY]).groupBy(HOLDER_KEY, month.alias("window_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto_pago").alias("paid"), F.max(F.col(DEATH_MARKER).isNotNull()).alias("death")
    )
    per_month = materialize(per_month, "payroll-months")
    latest = per_month.agg(F.max("window_month")).first()[0]
    holder = Window.partitionBy(HOLDER_KEY)
    number = F.year("window_month") * 12 + F.month("window_month")
    recent = holder.orderBy("number").rangeBetween(1 - months, 0)
    windows = per_month.withColumn("number", number).select(
        HOLDER_KEY,
        "window_month",
        F.sum("n").over(recent).alias("n_payments"),
        F.sum("paid").over(recent).alias("total_paid"),
        F.count(F.lit(1)).over(recent).cast("int").alias("active_months"),
        F.min(F.when(F.col("death"), F.col("window_month"))).over(holder).alias("first_death"),
    )
    alive = F.col("first_death").isNull() | (F.col("window_month") < F.col("first_death"))
    windows = windows.where(alive & (F.col("window_month") < F.lit(latest)))
    next_month = F.add_months("window_month", 1)
    death_next = F.when(F.col("first_death") == next_month, 1).otherwise(0)
    return windows.withColumn("death_next", death_next).drop("first_death")


def payroll_sliding_windows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Turns payroll histories into three-month windows per holder, labelled by
    whether a death is first recorded in the next month: training rows that know
    nothing of what follows them. Lands ``windows``, and per holder the number of
    windows of each class as ``class_counts``, in ``out_dir``."""
    out_dir = out_dir or output_dir(spark, "payroll_sliding_windows")
    rows = payroll_once(spark, folder, [HOLDER_KEY, "fecha_movimiento", "monto_pago", DEATH_MARKER])
    windows = landed(sliding_windows(rows), "windows", f"{out_dir}/windows")
    classes = [F.count_if(F.col("death_next") == c).alias(f"n_{name}") for c, name in enumerate(("no_death", "death"))]
    landed(windows.groupBy(HOLDER_KEY).agg(*classes), "class_counts", f"{out_dir}/class_counts")
    return windows


PAYROLL_SLIDING_WINDOWS_SQL = f"""
WITH {_ROWS_CTE}, m AS (
  SELECT hsid_pensiones_cliente, date_trunc('month', fecha_movimiento)::DATE AS window_month, count(*) AS n,
         sum(monto_pago) AS paid, bool_or(muerto IS NOT NULL) AS death
  FROM p WHERE hsid_pensiones_cliente IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT hsid_pensiones_cliente, window_month, (sum(n) OVER r)::BIGINT AS n_payments, sum(paid) OVER r AS total_paid,
         (count(*) OVER r)::INTEGER AS active_months,
         min(window_month) FILTER (WHERE death) OVER (PARTITION BY hsid_pensiones_cliente) AS first_death,
         max(window_month) OVER () AS latest
  FROM m WINDOW r AS (PARTITION BY hsid_pensiones_cliente ORDER BY window_month
                      RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW)
)
SELECT hsid_pensiones_cliente, window_month, n_payments, total_paid, active_months,
       CASE WHEN first_death = window_month + INTERVAL 1 MONTH THEN 1 ELSE 0 END AS death_next
FROM w WHERE window_month < latest AND (first_death IS NULL OR window_month < first_death)
"""


def recovered_holders(rows: DataFrame, holders: DataFrame) -> DataFrame:
    """Looks up the holder of payroll rows whose holder key is missing or unknown
    by their client number, leading zeros included.

    Client numbers are reduced to one row each before the lookup, so shared
    numbers multiply nothing; rows without a key or number are spread."""
    lost = joins.unmatched(rows.select(PAYROLL_KEY, HOLDER_KEY, "numero_cliente_id", "poliza_id"), holders, HOLDER_KEY)
    lost = lost.withColumnRenamed(HOLDER_KEY, "stored_key")
    numbers = holders.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("n_holders"), F.min(HOLDER_KEY).alias("holder"), F.min("poliza").alias("poliza")
    )
    found = joins.right_join_on_pairs(numbers, lost, [("cliente_id", "numero_cliente_id")])
    one = F.col("n_holders") == 1
    return found.select(
        PAYROLL_KEY,
        "stored_key",
        F.when(one, "recovered").when(F.col("n_holders") > 1, "ambiguous").otherwise("unknown").alias("status"),
        F.when(one, F.col("holder")).alias("recovered_key"),
        F.when(one, equality_flag("poliza_id", "poliza")).alias("policy_agrees"),
    )


def payroll_holder_recovery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recovers the holder of payroll rows that match none, through the client
    number, and tells for each lost row what was found. Lands the payroll with
    recovered keys filled in as ``payroll``, and the rows whose holder stays
    ambiguous or unknown as ``set_aside``, in ``out_dir``. Rows that match a
    holder keep theirs."""
    out_dir = out_dir or output_dir(spark, "payroll_holder_recovery")
    rows = materialize(payroll_once(spark, folder), "payroll-once")
    holders = clients(spark, folder).select(HOLDER_KEY, "cliente_id", "poliza")
    found = landed(recovered_holders(rows, holders), "recovery", f"{out_dir}/recovery")
    marked = rows.join(found.select(PAYROLL_KEY, "status", "recovered_key"), PAYROLL_KEY, "left")
    filled = marked.withColumn(HOLDER_KEY, F.coalesce("recovered_key", HOLDER_KEY))
    kept = F.coalesce(F.col("status"), F.lit("recovered")) == "recovered"
    landed(filled.where(kept).select(rows.columns), "payroll", f"{out_dir}/payroll")
    landed(marked.where(~kept).select(*rows.columns, "status"), "set_aside", f"{out_dir}/set_aside")
    return found


PAYROLL_HOLDER_RECOVERY_SQL = f"""
WITH {_ROWS_CTE}, lost AS (
  SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM pension_clients c WHERE c.hsid_pensiones_cliente = p.hsid_pensiones_cliente)
), n AS (
  SELECT cliente_id, count(*) AS n, min(hsid_pensiones_cliente) AS holder, min(poliza) AS poliza FROM pension_clients GROUP BY 1
)
SELECT ssid_datos_nomina, hsid_pensiones_cliente AS stored_key,
       CASE WHEN n.n = 1 THEN 'recovered' WHEN n.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
       CASE WHEN n.n = 1 THEN holder END AS recovered_key,
       CASE WHEN n.n = 1 THEN CASE WHEN poliza_id = poliza THEN 1 ELSE 0 END END AS policy_agrees
FROM lost LEFT JOIN n ON cliente_id = numero_cliente_id
"""


def payments_after_death(rows: DataFrame) -> DataFrame:
    """Payroll rows that move money after the pensioner's death: the rows with
    ``death_day``, ``known_day`` (first load that told of it) and ``known``,
    whether they were made after that day too. Pensioners are client numbers."""
    died = rows.where(F.col(DEATH_MARKER).isNotNull() & F.col("fecha_baja").isNotNull())
    deaths = died.groupBy("numero_cliente_id").agg(
        F.min("fecha_baja").alias("death_day"), F.min(F.to_date("carga_dt")).alias("known_day")
    )
    late = rows.join(deaths, "numero_cliente_id").where(F.col("fecha_movimiento") > F.col("death_day"))
    return late.withColumn("known", F.col("fecha_movimiento") > F.col("known_day"))


def pension_payments_after_death(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per pensioner, the payments made after a recorded death and those made
    when the death was already known, to be claimed back. The payments
    themselves are landed, row by row, in ``out_dir``."""
    columns = ["numero_cliente_id", HOLDER_KEY, "monto_pago", "fecha_movimiento", DEATH_MARKER, "fecha_baja", "carga_dt"]
    late = payments_after_death(payroll_once(spark, folder, columns))
    late = landed(late, "pension_payments_after_death", out_dir)
    paid_known = F.sum(F.when(F.col("known"), F.col("monto_pago")))
    return late.groupBy("numero_cliente_id", "death_day", "known_day").agg(
        F.count(F.lit(1)).alias("n_after_death"),
        F.sum("monto_pago").alias("paid_after_death"),
        F.count_if("known").alias("n_after_known"),
        F.coalesce(paid_known, F.lit(0.0)).alias("paid_after_known"),
    )


PENSION_PAYMENTS_AFTER_DEATH_SQL = f"""
WITH {_ROWS_CTE}, d AS (
  SELECT numero_cliente_id, min(fecha_baja) AS death_day, min(carga_dt::DATE) AS known_day
  FROM p WHERE muerto IS NOT NULL AND fecha_baja IS NOT NULL GROUP BY 1
)
SELECT numero_cliente_id, death_day, known_day, count(*)::BIGINT AS n_after_death, sum(monto_pago)::DOUBLE AS paid_after_death,
       count(*) FILTER (WHERE fecha_movimiento > known_day)::BIGINT AS n_after_known,
       coalesce(sum(monto_pago) FILTER (WHERE fecha_movimiento > known_day), 0)::DOUBLE AS paid_after_known
FROM p JOIN d USING (numero_cliente_id) WHERE fecha_movimiento > death_day GROUP BY 1, 2, 3
"""
