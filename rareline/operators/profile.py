"""Table profiles: class balance, completeness, cardinality, schema.

Every profile here is one or two aggregations over the data; what reaches
the driver, if anything, is sized by the number of columns or classes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """One row: ``n_rows``, ``n_positive`` (label 1), ``n_negative`` (label 0)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    )


def split_class_counts(df: DataFrame, split: str, label: str) -> DataFrame:
    """Rows per split and label value present: ``split, label, n_rows``."""
    return df.groupBy(split, label).agg(F.count(F.lit(1)).alias("n_rows"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class present: ``label, n_rows, weight`` with weight =
    N / (2 * n_class), so both classes carry equal total weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    # A window over the per-class table: one row per class.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(label, "n_rows", (total.cast("double") / (2.0 * F.col("n_rows"))).alias("weight"))


def with_class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Adds ``out`` = N / (2 * n_class) to every row (join against the
    per-class table, which has one row per class)."""
    weights = class_weights(df, label).select(label, F.col("weight").alias(out))
    return df.join(F.broadcast(weights), label, "left")


def imbalance_report(df: DataFrame, label: str) -> DataFrame:
    """Per distinct label value (null its own class): ``label`` as text,
    ``n_rows``, ``percent`` of all rows and ``n_columns`` of the table."""
    counts = df.groupBy(F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # A window over the per-class table: one row per label value.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "label",
        "n_rows",
        (F.lit(100.0) * F.col("n_rows") / total).alias("percent"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def completeness_profile(df: DataFrame) -> DataFrame:
    """Per column: ``feature``, ``completeness`` = non-null rows / all rows,
    ``null_fraction`` = 1 - completeness and ``rank`` by completeness
    ascending, ties by name. NaN and empty text count as present.

    One aggregation computes every column's count at once; the single result
    row is unpivoted in Spark.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(names)]
    )
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_c{i}").alias("nn")) for i, c in enumerate(names)])
    long = counts.select("_n", F.explode(items).alias("_it")).select(
        F.col("_it.feature").alias("feature"),
        F.when(F.col("_n") > 0, F.col("_it.nn") / F.col("_n")).cast("double").alias("completeness"),
    )
    # Ranks the profile itself: one row per column of the table.
    order = Window.orderBy(F.col("completeness").asc(), F.col("feature").asc())
    return long.select(
        "feature",
        "completeness",
        (F.lit(1.0) - F.col("completeness")).alias("null_fraction"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def most_complete(profile: DataFrame, fraction: float = 0.2) -> DataFrame:
    """The floor(C * fraction) most complete columns of a profile (C rows),
    ties by name; ``rank`` 1 is the most complete."""
    order = Window.orderBy(F.col("completeness").desc(), F.col("feature").asc())
    n_columns = F.count(F.lit(1)).over(Window.partitionBy()).alias("_n")
    ranked = profile.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "completeness", n_columns)
    return ranked.where(F.col("rank") <= F.floor(F.col("_n") * fraction)).drop("_n")


def cardinality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column of each table: ``table_name, column_name, n_non_null,
    n_distinct`` (values compared exactly). Values are unpivoted and
    counted per (column, value) with map-side combine, then per column."""
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in text_cols])
        long = df.select(F.explode(pairs).alias("_kv")).select(
            F.lit(name).alias("table_name"), "_kv.column_name", "_kv.value"
        )
        parts.append(long.where(F.col("value").isNotNull()))
        # Columns that are entirely null still get a row (built in the JVM).
        parts.append(
            df.sparkSession.range(1).select(
                F.lit(name).alias("table_name"),
                F.explode(F.array(*[F.lit(c) for c in text_cols])).alias("column_name"),
                F.lit(None).cast("string").alias("value"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_value = union.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_value.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_non_null"),
        F.count(F.col("value")).alias("n_distinct"),
    )


def schema_listing(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: ``table_name, position`` (1-based),
    ``column_name`` and ``data_type`` (short type name). Reads no data."""
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
