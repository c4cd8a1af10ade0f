"""Sorts, top-k and fraction cut-offs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareline.sources.storage import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task (TakeOrderedAndProject): only k rows per partition move, never the
    whole table. Include a unique tie-break in ``order`` for a stable result.
    """
    limited = df.orderBy(*order).limit(k)
    # Numbers the k rows already taken; the window sees only those.
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_rows(df: DataFrame, by: str, ascending: bool = True) -> DataFrame:
    """Global sort on one column; nulls first when ascending."""
    return df.orderBy(F.col(by).asc_nulls_first() if ascending else F.col(by).desc_nulls_last())


def numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows with a 1-based ``rank`` by ``order``, for tables of any size:
    rows are range-partitioned by ``order``, written once, numbered inside their
    partition and shifted by the rows of all partitions before it."""
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "ranked")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = ranged.withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    ranked = local.join(F.broadcast(shifts), "_part").withColumn("rank", F.col("_row") + F.col("_before"))
    return ranked.drop("_part", "_row", "_before")


def top_fraction(df: DataFrame, order: Sequence[Column], fraction: float = 0.2) -> DataFrame:
    """The top ``floor(count * fraction)`` rows by ``order`` with a 1-based
    ``rank``, for tables of any size."""
    ranked = numbered(df, order)
    return ranked.where(F.col("rank") <= int(ranked.count() * fraction)).orderBy("rank")
