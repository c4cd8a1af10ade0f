"""Removing repeated rows: exact copies and resent events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows are equal when every column is equal,
    nulls comparing equal (and NaN equal to NaN)."""
    return df.distinct()


def earliest_copy(
    df: DataFrame, key: str | Sequence[str], order_by: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the copy with the smallest ``order_by`` (for example
    the earliest arrival time). Rows tied on key and ``order_by`` must be
    exact copies; among them the choice is deterministic anyway because the
    whole row takes part in the comparison.

    ``columns`` (default: all) are the columns to keep; naming only the
    needed ones lets Catalyst prune the scan, since the copy is carried as
    one packed value. One partitioned aggregation with map-side combine: a
    key repeated many times is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        wanted = set(columns) | set(keys) | {order_by}
        df = df.select(*[c for c in df.columns if c in wanted])
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in [order_by] + [c for c in others if c != order_by]])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def copies_per_key(df: DataFrame, key: str, min_copies: int = 2) -> DataFrame:
    """Keys that occur in at least ``min_copies`` rows, with their row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= min_copies)
    )
