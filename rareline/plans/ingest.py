"""Landing jobs: validated file ingest, incremental merges and table extracts.

Targets are append-only Parquet folders. A rerun appends only keys that
are not already landed, so rerunning on the same input leaves the table
unchanged, and no job ever deletes or overwrites files it did not write in
the same run. Views collapse any repeat that a crash between two appends
could leave (latest load per key).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rareline.functions.columns import normalized_text
from rareline.operators import dedup
from rareline.sources.storage import folder_bytes, list_folder, move_folder, output_dir, path_exists
from rareline.sources.tables import CLIENTS, PAYMENTS, PAYROLL, load_table, table_path

# Declared schema of raw payments: the file is read with it, never inferred.
PAYMENT_SCHEMA = (
    "txn_id bigint, step int, txn_type string, amount double, name_orig string, oldbalance_org double, "
    "newbalance_orig double, name_dest string, oldbalance_dest double, newbalance_dest double, "
    "is_fraud int, is_flagged_fraud int, ingest_ts timestamp_ntz"
)
PAYMENT_TYPES = ["PAYMENT", "CASH_OUT", "CASH_IN", "TRANSFER", "DEBIT"]
FIRST_STEP, LAST_STEP = 1, 744


def _null_safe_anti(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(existing[k])
        cond = c if cond is None else cond & c
    return df.join(existing, cond, "left_anti")


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Appends the rows of ``df`` whose ``keys`` are not yet in the Parquet
    table at ``path`` (created by the first landing, even when empty). One
    job: the anti join against the landed keys feeds the write directly."""
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        df = _null_safe_anti(df, existing, keys)
    df.write.mode("append").parquet(path)


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------


def validate_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): ``txn_type`` is trimmed and upper-cased; a row is bad
    when its type is unknown, the amount is null or negative, the step lies
    outside 1..744 or either flag is not 0/1. Bad rows carry ``reason``."""
    rows = raw.withColumn("txn_type", normalized_text("txn_type"))
    reason = (
        F.when(~F.coalesce(F.col("txn_type").isin(*PAYMENT_TYPES), F.lit(False)), "unknown_type")
        .when(F.col("amount").isNull() | (F.col("amount") < 0), "bad_amount")
        .when(~F.coalesce(F.col("step").between(FIRST_STEP, LAST_STEP), F.lit(False)), "bad_step")
        .when(~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False)), "bad_label")
        .when(~F.coalesce(F.col("is_flagged_fraud").isin(0, 1), F.lit(False)), "bad_flag")
    )
    tagged = rows.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def land_payments(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validates raw payments, quarantines bad rows (with a reason) in
    ``<out_dir>/quarantine`` and lands one row per good ``txn_id`` (its
    earliest-arriving copy) in ``<out_dir>/clean``; reruns add nothing new. A
    copy that arrived earlier than the landed one is added and takes its place
    in the table returned."""
    good, bad = validate_payments(raw)
    clean = dedup.earliest_copy(good, "txn_id", "ingest_ts")
    landed = f"{out_dir}/clean"
    if path_exists(raw.sparkSession, landed):
        known = raw.sparkSession.read.parquet(landed).groupBy(F.col("txn_id").alias("_id")).agg(F.min("ingest_ts").alias("_ts"))
        late = F.col("_ts").isNull() | (F.col("ingest_ts") < F.col("_ts"))
        clean = clean.join(known, F.col("txn_id").eqNullSafe(F.col("_id")), "left").where(late).drop("_id", "_ts")
    clean.write.mode("append").parquet(landed)
    append_new(bad.distinct(), f"{out_dir}/quarantine", ["txn_id", "ingest_ts", "reason"])
    return dedup.earliest_copy(raw.sparkSession.read.parquet(landed), "txn_id", "ingest_ts")


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw payment CSV files with a header, read with the declared schema."""
    from rareline.sources.files import read_csv

    return read_csv(spark, path, PAYMENT_SCHEMA)


def payments_file_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Loads raw payments with the declared schema, normalizes the type,
    quarantines bad rows with a reason and lands one row per good
    ``txn_id`` (its earliest-arriving copy) in ``<out_dir>/clean``; bad rows
    go to ``<out_dir>/quarantine``. Returns the clean table. (For CSV input
    use :func:`read_payments_csv` and :func:`land_payments`.)"""
    target = out_dir or output_dir(spark, "payments_file_ingest")
    raw = spark.read.schema(PAYMENT_SCHEMA).parquet(table_path(folder, PAYMENTS))
    return land_payments(raw, target)


PAYMENTS_FILE_INGEST_SQL = """
WITH t AS (SELECT * REPLACE (upper(trim(txn_type)) AS txn_type) FROM payment_txns),
g AS (
  SELECT * FROM t
  WHERE txn_type IN ('PAYMENT', 'CASH_OUT', 'CASH_IN', 'TRANSFER', 'DEBIT') AND amount >= 0
    AND step BETWEEN 1 AND 744 AND is_fraud IN (0, 1) AND is_flagged_fraud IN (0, 1)
)
SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1
"""


# --------------------------------------------------------------------------
# Payroll incremental merge
# --------------------------------------------------------------------------

PAYROLL_KEY = "ssid_datos_nomina"
LOAD_TIME = "carga_dt"


def last_merged_day(spark: SparkSession, target: str) -> str | None:
    """The latest load day merged into ``target`` (ISO date), or None."""
    log = f"{target}/log"
    days = [d for run in list_folder(spark, log) for d in list_folder(spark, f"{log}/{run}")]
    return max((d.partition("=")[2] for d in days if d[-1:].isdigit()), default=None)


def _base_and_later(spark: SparkSession, target: str) -> tuple[list[str], list[str]]:
    """The folder that holds most of the table (its newest complete snapshot,
    or else the first run), and those of the runs merged after it."""
    runs = [r for r in list_folder(spark, f"{target}/snapshots") if path_exists(spark, f"{target}/snapshots/{r}/_SUCCESS")]
    newest = max(runs, default="")
    later = [f"{target}/log/{r}" for r in list_folder(spark, f"{target}/log") if r > newest]
    return ([f"{target}/snapshots/{newest}"], later) if newest else (later[:1], later[1:])


def _stored(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    base, later = _base_and_later(spark, target)
    if not base:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*base, *later)


def merged_view(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """One row per key with the values of its latest load; a row without load
    time counts as the earliest."""
    others = [c for c in schema.names if c not in (PAYROLL_KEY, LOAD_TIME)]
    latest = _stored(spark, target, schema).groupBy(PAYROLL_KEY).agg(F.max(F.struct(LOAD_TIME, *others)).alias("_v"))
    return latest.select(PAYROLL_KEY, "_v.*").select(*schema.names)


def merge_loads(spark: SparkSession, source: DataFrame, target: str, max_days: int | None = None) -> int:
    """Upserts the rows of ``source`` into ``target`` by load day (date of
    ``carga_dt``) and returns the number of days merged.

    Pending are all rows that are new or later than what is stored for their
    key, whatever their day: rows of a day that was merged half loaded and rows
    without a load time arrive too. They are written once, by day, and each day
    is then committed on its own, in day order, by moving its folder into the
    log; after a stop the next run merges what is left. Once the runs since the
    last snapshot are as large as it, the merged table is written as a new one:
    reads stay short, and writing follows the rows that arrive. ``max_days``
    limits the days of one run."""
    stored = merged_view(spark, target, source.schema).select(
        F.col(PAYROLL_KEY).alias("_key"), F.struct(LOAD_TIME).alias("_time")
    )
    newer = F.col("_time").isNull() | (F.struct(LOAD_TIME) > F.col("_time"))
    pending = source.join(stored, F.col(PAYROLL_KEY).eqNullSafe(F.col("_key")), "left").where(newer)
    pending = pending.select(*source.columns, F.to_date(LOAD_TIME).alias("load_day"))
    run = f"{time.time_ns():020d}"
    staged = f"{target}/staged/{run}"
    pending.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(staged)
    days = [d for d in list_folder(spark, staged) if d.startswith("load_day=")]
    days = sorted(days, key=lambda d: (d[-1].isdigit(), d))[:max_days]
    for day in days:
        move_folder(spark, f"{staged}/{day}", f"{target}/log/{run}/{day}")
    base, later = _base_and_later(spark, target)
    if later and folder_bytes(spark, *later) >= folder_bytes(spark, *base):
        merged_view(spark, target, source.schema).write.parquet(f"{target}/snapshots/{run}")
    return len(days)


def payroll_incremental_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merges payroll loads by day into ``target`` (a fresh folder by
    default) and returns the merged table: one row per payroll row id with
    the values of its latest load."""
    source = load_table(spark, folder, PAYROLL)
    where = target or output_dir(spark, "payroll_merge")
    merge_loads(spark, source, where)
    return merged_view(spark, where, source.schema)


PAYROLL_INCREMENTAL_MERGE_SQL = """
SELECT * FROM pension_payroll
QUALIFY row_number() OVER (PARTITION BY ssid_datos_nomina ORDER BY carga_dt DESC) = 1
"""


# --------------------------------------------------------------------------
# Table extracts
# --------------------------------------------------------------------------


def extract_tables(
    spark: SparkSession,
    readers: Mapping[str, Callable[[], DataFrame]],
    out_dir: str,
) -> DataFrame:
    """Copies each source table unchanged (copies included) into its own
    Parquet folder ``<out_dir>/<name>`` and reports ``table_name, n_rows,
    n_columns`` from what was written. Each reader returns a DataFrame that
    its source reads in parallel (for JDBC: key-range slices, see
    :func:`rareline.sources.jdbc.read_jdbc`)."""
    rows = []
    for name, read in readers.items():
        df = read()
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        landed = spark.read.parquet(path)
        rows.append((name, landed.count(), len(landed.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


def pension_tables_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands both pension tables, unchanged, each in its own folder, and
    reports their row and column counts. Here the source is the Parquet
    warehouse export (read in parallel file splits); the same job runs
    against the database with :func:`rareline.sources.jdbc.read_jdbc`
    readers."""
    target = out_dir or output_dir(spark, "pension_extract")
    readers = {name: (lambda n=name: load_table(spark, folder, n)) for name in (CLIENTS, PAYROLL)}
    return extract_tables(spark, readers, target)


PENSION_TABLES_EXTRACT_SQL = """
SELECT 'pension_clients' AS table_name, (SELECT count(*) FROM pension_clients)::BIGINT AS n_rows,
       (SELECT count(*) FROM (DESCRIBE pension_clients))::INTEGER AS n_columns
UNION ALL
SELECT 'pension_payroll', (SELECT count(*) FROM pension_payroll)::BIGINT,
       (SELECT count(*) FROM (DESCRIBE pension_payroll))::INTEGER
"""


# --------------------------------------------------------------------------
# Database reads (JDBC)
# --------------------------------------------------------------------------


def payments_db_read(
    spark: SparkSession,
    connection: str = "payments",
    table: str = "payment_txns",
    where: str | None = None,
    num_slices: int = 64,
) -> DataFrame:
    """Reads the payments table from a database: the query (with the optional
    ``where`` filter) is pushed to the database whole, and read in
    ``num_slices`` parallel ``txn_id`` ranges whose bounds the database
    computes. Types are the database's declared types. URL and credentials
    come from ``spark.rareline.jdbc.<connection>.*``, never from code."""
    from rareline.sources import jdbc

    url, props = jdbc.connection_from_conf(spark, connection)
    query = f"SELECT * FROM {table}" + (f" WHERE {where}" if where else "")
    bounds = jdbc.key_bounds(spark, url, f"({query}) q", "txn_id", props)
    return jdbc.read_query(spark, url, query, props, key="txn_id", num_slices=num_slices, bounds=bounds)


def pension_tables_extract_jdbc(
    spark: SparkSession, out_dir: str, connection: str = "pension", num_slices: int = 64
) -> DataFrame:
    """The extract of :func:`pension_tables_extract` from the warehouse
    database: each table read in parallel key-range slices of its row id
    (URL and credentials from ``spark.rareline.jdbc.<connection>.*``)."""
    from rareline.sources import jdbc

    url, props = jdbc.connection_from_conf(spark, connection)
    keys = {CLIENTS: "hsid_pensiones_cliente", PAYROLL: "ssid_datos_nomina"}
    readers = {
        name: (lambda n=name, k=key: jdbc.read_jdbc(spark, url, n, props, key=k, num_slices=num_slices))
        for name, key in keys.items()
    }
    return extract_tables(spark, readers, out_dir)
