"""Named source tables stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENTS = "payment_txns"
CLAIMS = "insurance_claims"
CLIENTS = "pension_clients"
PAYROLL = "pension_payroll"

SOURCE_TABLES = (PAYMENTS, CLAIMS, CLIENTS, PAYROLL)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned and filters
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))
