"""SQL over registered tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, args: Mapping[str, object] | None = None, **tables: DataFrame) -> DataFrame:
    """Registers each DataFrame in ``tables`` as a temporary view under its
    keyword name and runs ``query`` with named parameter markers bound from
    ``args`` (``:name`` in the text). Values are bound, never pasted into the
    text, so a key such as '0000012345' stays text and cannot inject SQL.
    Filters on the views reach the underlying scans (Parquet or JDBC)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))


def lookup(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly as text."""
    from pyspark.sql import functions as F

    return df.where(F.col(column) == F.lit(value).cast("string"))


def from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table from computed rows (statistics, coefficients, reports)
    with a declared schema, so it can be queried, joined and written like any
    other table. Meant for results sized by columns or classes."""
    return spark.createDataFrame(rows, schema)


def describe_schema(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as rows: ``position`` (1-based), ``column_name``
    and ``data_type``. Reads no data."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return from_rows(df.sparkSession, rows, "position int, column_name string, data_type string")
