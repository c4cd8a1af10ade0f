"""Reproducible keyed splits and class-balanced samples.

All draws use :func:`rareline.functions.hashing.uniform` on a record key, so
they do not depend on partitioning or task retries and rows sharing a key
(copies, or all rows of one record) are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareline.functions.hashing import uniform


def keyed_split(
    df: DataFrame,
    key: str,
    share: float,
    seed: str = "split",
    names: tuple[str, str] = ("train", "test"),
    out: str = "split",
) -> DataFrame:
    """Adds ``out``: ``names[0]`` when uniform(seed, key) < share, else
    ``names[1]``. Splits are disjoint and cover every row; a null key goes
    to ``names[1]``."""
    return df.withColumn(out, F.when(uniform(seed, key) < F.lit(share), names[0]).otherwise(names[1]))


def class_fractions(df: DataFrame, label: str) -> tuple[int, int, int]:
    """(N, Np, Nn): all rows, rows with label 1 and with label 0, in one
    aggregation. Only three numbers reach the driver."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("np"),
        F.count_if(F.col(label) == 0).alias("nn"),
    ).first()
    return int(row["n"]), int(row["np"]), int(row["nn"])


def _keep_fraction(label: str, n: int, n_pos: int, n_neg: int):
    if n == 0:
        return F.lit(None).cast("double")
    # Each class is kept at the other class's share of all rows.
    return F.when(F.col(label) == 0, F.lit(n_pos / n)).when(F.col(label) == 1, F.lit(n_neg / n))


def balanced_sample(df: DataFrame, label: str, key: str, seed: str = "sample0") -> DataFrame:
    """Keeps a row when uniform(seed, key) is below Np/N for label 0 and
    below Nn/N for label 1: both classes shrink to an expected Np*Nn/N rows."""
    n, n_pos, n_neg = class_fractions(df, label)
    return df.where(uniform(seed, key) < _keep_fraction(label, n, n_pos, n_neg))


def balanced_samples(
    df: DataFrame,
    label: str,
    key: str,
    k: int = 4,
    seed_prefix: str = "sample",
    tag: str = "g_id",
) -> DataFrame:
    """``k`` balanced samples (seeds ``<prefix>0`` .. ``<prefix>{k-1}``) stacked
    with ``tag`` = sample number. Samples are independent draws, so they
    overlap; one scan serves all of them (each row is expanded over the k
    seeds and filtered)."""
    n, n_pos, n_neg = class_fractions(df, label)
    expanded = df.withColumn(tag, F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    seed = F.concat(F.lit(seed_prefix), F.col(tag).cast("string"))
    return expanded.where(uniform(seed, key) < _keep_fraction(label, n, n_pos, n_neg))


def sample_overlap(stacked: DataFrame, key: str, tag: str = "g_id") -> DataFrame:
    """For k = 1, 2, ...: ``n_ids``, the number of distinct keys that appear
    in exactly k of the stacked samples."""
    per_key = stacked.groupBy(key).agg(F.countDistinct(tag).cast("int").alias("k"))
    return per_key.groupBy("k").agg(F.count(F.lit(1)).alias("n_ids"))
