"""Coefficient reports for fitted linear models. Inputs are tables with one
row per feature, so they are small by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def signed_coefficients(coefs: DataFrame, top_n: int | None = None, feature: str = "feature", value: str = "coefficient") -> DataFrame:
    """Non-zero coefficients: positives by falling value, then negatives from
    the most negative up (zeros dropped), with ``rank`` from 1; ``top_n``
    keeps ranks 1..top_n. Returns ``rank, feature, sign, coefficient``."""
    nz = coefs.where(F.col(value) != 0)
    # Windows here number coefficients: one row per model feature.
    group = F.when(F.col(value) > 0, 0).otherwise(1)
    key = F.when(F.col(value) > 0, -F.col(value)).otherwise(F.col(value))
    order = Window.orderBy(group, key, F.col(feature))
    ranked = nz.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(feature).alias("feature"),
        F.when(F.col(value) > 0, "+").otherwise("-").alias("sign"),
        F.col(value).alias("coefficient"),
    )
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked


def coefficients_side_by_side(coefs: DataFrame, feature: str = "feature", value: str = "coefficient") -> DataFrame:
    """Positive and negative coefficients next to each other by falling
    magnitude: row r holds the r-th largest positive (``pos_id`` = r) and the
    r-th largest-magnitude negative (``neg_id`` = P + r, P positives;
    ``neg_coeff`` as magnitude). The shorter side is null; zeros dropped."""
    pos = coefs.where(F.col(value) > 0).select(
        F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(feature))).cast("int").alias("rank"),
        F.col(feature).alias("pos_feature"),
        F.col(value).alias("pos_coeff"),
    )
    neg = coefs.where(F.col(value) < 0).select(
        F.row_number().over(Window.orderBy(F.col(value).asc(), F.col(feature))).cast("int").alias("rank"),
        F.col(feature).alias("neg_feature"),
        (-F.col(value)).alias("neg_coeff"),
    )
    n_pos = pos.count()
    joined = pos.join(neg, "rank", "full_outer")
    return joined.select(
        "rank",
        F.when(F.col("pos_feature").isNotNull(), F.col("rank")).cast("int").alias("pos_id"),
        "pos_feature",
        "pos_coeff",
        F.when(F.col("neg_feature").isNotNull(), F.col("rank") + F.lit(n_pos)).cast("int").alias("neg_id"),
        "neg_feature",
        "neg_coeff",
    )
