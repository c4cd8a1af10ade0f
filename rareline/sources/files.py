"""File sources and sinks: CSV in, CSV and Parquet out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps are written with microseconds so a CSV round trip is lossless;
# reading accepts them with or without the fraction.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_TEXT = "yyyy-MM-dd"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """Reads CSV files with a header. With ``schema`` the types are declared
    (no inference pass, and identifiers such as '00074490' stay text);
    without it Spark infers them with an extra pass over the data. Quotes
    inside fields are doubled (RFC 4180). ``multi_line`` reads quoted fields
    that span lines, at the cost of one task per file."""
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("dateFormat", DATE_TEXT)
        .option("timestampFormat", TIMESTAMP_READ)
        .option("timestampNTZFormat", TIMESTAMP_READ)
    )
    if multi_line:
        reader = reader.option("multiLine", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes ``df`` as CSV with a header to a new folder (fails if it
    exists). Dates and timestamps are written as text in fixed formats;
    fields with separators, quotes or line breaks are quoted, quotes doubled.
    ``single_file`` funnels the data through one task: only for small
    outputs such as reports."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.option("header", True)
        .option("escape", '"')
        .option("dateFormat", DATE_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .mode("errorifexists")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet to a new folder (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)
