"""Exact medians of large groups, without gathering any group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareline.sources.storage import materialize


def medians(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """The exact median of each of ``columns`` per value of ``group``.

    Returns ``group`` and the columns, one row per group (a null group is a group
    of its own); the median of an even count is the mean of the two middle
    values. Nulls are left out; a column without values in a group is null.

    Values are counted, with map-side combine, and the distinct ones dealt by
    range. Each range numbers its own, and the sizes of the ranges before it tell
    where it starts, so a group's middle is found without one task holding it.
    """
    key = F.struct(F.col(group).alias("of"))
    values = df.select(key.alias("key"), F.posexplode(F.array(*(F.col(c).cast("double") for c in columns))).alias("column", "value"))
    counts = values.dropna(subset=["value"]).groupBy("key", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Written once: a range exchange that ran twice could cut the ranges elsewhere.
    ranged = counts.repartitionByRange("key", "column", "value").withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "value-counts")

    keys = ["key", "column"]
    until_now = Window.unboundedPreceding, -1
    sizes = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("size"))
    of_group = Window.partitionBy(*keys)
    sizes = sizes.select(
        *keys,
        "range",
        F.coalesce(F.sum("size").over(of_group.orderBy("range").rowsBetween(*until_now)), F.lit(0)).alias("before"),
        F.sum("size").over(of_group).alias("all"),
    )
    inside = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(*until_now))
    placed = ranged.withColumn("inside", F.coalesce(inside, F.lit(0))).join(sizes, [*keys, "range"])
    first = F.col("before") + F.col("inside")
    holds = lambda rank: F.max(F.when((first <= rank) & (rank < first + F.col("n")), F.col("value")))
    middle = placed.groupBy(*keys).agg(
        ((holds(F.floor((F.col("all") - 1) / 2)) + holds(F.floor(F.col("all") / 2))) / 2).alias("median")
    )
    each = (F.max(F.when(F.col("column") == i, F.col("median"))).alias(c) for i, c in enumerate(columns))
    return middle.groupBy("key").agg(*each).select(F.col("key.of").alias(group), *columns)
