"""ROC AUC, exact and binned, per group, computed as distributed Spark jobs.

Exact AUC is the Mann-Whitney statistic: the chance that a random positive
outscores a random negative, ties counting half,

    U = sum over scores v of pos(v) * (negatives below v + neg(v) / 2).

It needs a prefix count in score order, yet no task ever sees all scores:

1. rows are reduced to one row per (group, distinct score) with positive and
   negative counts (map-side combine, so a hot score value is one row);
2. those rows are range-partitioned by (group, score) -- Spark samples the
   boundaries so partitions are balanced -- and each row is tagged with its
   partition number, which orders the partitions by score;
3. inside each (group, partition) a window gives the local prefix, and the
   partition is reduced to (local U, positives, negatives);
4. those summaries, at most partitions x groups rows, are combined:
   U = sum of local U + positives * negatives of all earlier partitions.

One plan, one pass over the distinct scores after the range exchange; the
partition numbers are read right after that exchange, so a retried task sees
the same boundaries.

Binned AUC avoids the sort: per group, approximate quantiles of the score
give at most ``num_bins - 1`` cut points; each row is placed in its bin by a
binary search in the JVM (Spark ML's Bucketizer), bins are counted, and the ROC curve through the bin
edges is integrated by the trapezoid rule. Its error is bounded by the share
of positive-negative pairs that fall into the same bin with different scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _score_counts(df: DataFrame, score: str | Column, label: str | Column, by: Sequence[str]) -> DataFrame:
    score_col = (F.col(score) if isinstance(score, str) else score).cast("double")
    label_col = (F.col(label) if isinstance(label, str) else label).cast("double")
    base = df.select(*by, score_col.alias("_score"), label_col.alias("_label")).where(
        F.col("_score").isNotNull() & F.col("_label").isin(0.0, 1.0)
    )
    return base.groupBy(*by, "_score").agg(
        F.sum(F.when(F.col("_label") == 1.0, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_label") == 0.0, 1).otherwise(0)).cast("long").alias("_neg"),
    )


def _finish(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    # Without groups the result is one row even for no input (0 events).
    events = F.coalesce(F.col("n_events"), F.lit(0)).cast("long")
    positives = F.coalesce(F.col("n_positive"), F.lit(0)).cast("long")
    n_pos = positives.cast("double")
    n_neg = (events - positives).cast("double")
    return sums.select(
        *by,
        events.alias("n_events"),
        positives.alias("n_positive"),
        F.when((n_pos > 0) & (n_neg > 0), F.col("_u") / (n_pos * n_neg)).cast("double").alias("auc"),
    )


def roc_auc(df: DataFrame, score: str | Column, label: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label`` per group of ``by``.

    Returns ``by..., n_events, n_positive, auc``; ``auc`` is null when a class
    is absent from the group. Rows with a null score or a label other than
    0/1 are ignored.
    """
    by = list(by)
    counts = _score_counts(df, score, label, by)
    ranged = counts.repartitionByRange(*by, "_score").withColumn("_part", F.spark_partition_id())
    lower_scores = Window.partitionBy(*by, "_part").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below", F.coalesce(F.sum("_neg").over(lower_scores), F.lit(0)))
    per_part = local.groupBy(*by, "_part").agg(
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_u_local"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    earlier_parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier_parts), F.lit(0)))
    sums = per_part.groupBy(*by).agg(
        F.sum(F.col("_u_local") + F.col("_p") * F.col("_offset")).alias("_u"),
        F.sum(F.col("_p") + F.col("_n")).alias("n_events"),
        F.sum("_p").alias("n_positive"),
    )
    return _finish(sums, by)


def roc_auc_binned(
    df: DataFrame,
    score: str | Column,
    label: str | Column,
    by: Sequence[str] = (),
    num_bins: int = 1000,
    accuracy: int = 100000,
) -> DataFrame:
    """ROC AUC through at most ``num_bins`` score thresholds per group.

    Same output as :func:`roc_auc`; counts are exact, ``auc`` approximate.
    The only data brought to the driver are the cut points: at most
    ``num_bins - 1`` numbers per group.
    """
    by = list(by)
    score_col = (F.col(score) if isinstance(score, str) else score).cast("double")
    label_col = (F.col(label) if isinstance(label, str) else label).cast("double")
    base = df.select(*by, score_col.alias("_score"), label_col.alias("_label")).where(
        F.col("_score").isNotNull() & F.col("_label").isin(0.0, 1.0)
    )
    probs = [i / num_bins for i in range(1, num_bins)]
    group_key = F.to_json(F.struct(*[F.col(k) for k in by])) if by else F.lit("")
    cuts_rows = (
        base.withColumn("_g", group_key)
        .groupBy("_g")
        .agg(F.percentile_approx("_score", probs, accuracy).alias("_cuts"))
        .collect()
    )
    inf = float("inf")
    keys, splits = [], []
    for r in cuts_rows:
        cuts = np.unique(np.asarray(r["_cuts"], dtype="float64"))
        cuts = cuts[np.isfinite(cuts)]
        keys.append(r["_g"])
        splits.append([-inf, *cuts.tolist(), inf])
    # One score column per group (null outside it) with that group's cut
    # points: Spark ML's Bucketizer places each value by binary search in the
    # JVM; a value equal to a cut goes to the upper bin.
    staged = base.withColumn("_g", group_key)
    staged = staged.select(
        "*", *[F.when(F.col("_g") == F.lit(k), F.col("_score")).alias(f"_s{i}") for i, k in enumerate(keys)]
    )
    if keys:
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=[f"_s{i}" for i in range(len(keys))],
            outputCols=[f"_b{i}" for i in range(len(keys))],
            handleInvalid="keep",
        )
        binned = bucketizer.transform(staged).withColumn(
            "_bin", F.coalesce(*[F.col(f"_b{i}") for i in range(len(keys))]).cast("int")
        )
    else:
        binned = staged.withColumn("_bin", F.lit(0))
    per_bin = binned.groupBy(*by, "_bin").agg(
        F.sum(F.when(F.col("_label") == 1.0, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_label") == 0.0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    lower_bins = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(lower_bins), F.lit(0)))
    sums = per_bin.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_u"),
        F.sum(F.col("_pos") + F.col("_neg")).alias("n_events"),
        F.sum("_pos").alias("n_positive"),
    )
    return _finish(sums, by)


def score_shift(df: DataFrame, score: str, later: str, by: Sequence[str]) -> DataFrame:
    """Largest absolute difference between the cumulative score distributions
    of two sets of rows per group of ``by``: 0 when alike, 1 when apart.

    ``later`` is a boolean column that tells the sets apart; rows where it or
    the score is null are left out. Returns ``by..., score_shift``, null where
    a set is empty. As in :func:`roc_auc`, distinct scores are dealt by range
    and the ranges' running sums are combined, so no task sees all scores.
    """
    by = list(by)
    key = F.struct(*by)
    rows = df.select(*by, F.col(score).alias("_score"), F.col(later).alias("_later")).dropna(subset=["_score", "_later"])
    sets = [F.count_if(~F.col("_later")), F.count_if("_later")]
    counts = rows.groupBy(*by, "_score").agg(sets[0].alias("_a"), sets[1].alias("_b"))
    totals = rows.groupBy(*by).agg(sets[0].alias("_all_a"), sets[1].alias("_all_b")).select(key.alias("_key"), "_all_a", "_all_b")
    # Differences are whole numbers over the common denominator of both shares.
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    step = whole("_a") * whole("_all_b") - whole("_b") * whole("_all_a")
    steps = counts.withColumn("_key", key).join(totals, "_key")
    steps = steps.select(*by, "_score", step.alias("_step"), (whole("_all_a") * whole("_all_b")).alias("_whole"))
    ranged = steps.repartitionByRange(*by, "_score").withColumn("_part", F.spark_partition_id())
    so_far = F.sum("_step").over(Window.partitionBy(*by, "_part").orderBy("_score").rowsBetween(Window.unboundedPreceding, 0))
    parts = ranged.withColumn("_apart", so_far).groupBy(*by, "_part")
    parts = parts.agg(F.sum("_step").alias("_sum"), F.min("_apart").alias("_low"), F.max("_apart").alias("_high"), F.max("_whole").alias("_whole"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    apart = F.greatest(F.abs(F.col("_before") + F.col("_low")), F.abs(F.col("_before") + F.col("_high")))
    both = F.nullif(F.max("_whole"), F.lit(0)).cast("double")
    return parts.groupBy(*by).agg((F.max(apart).cast("double") / both).alias("score_shift"))


def computed(report: DataFrame) -> DataFrame:
    """A report of a few rows, computed now: what it reads may then be released."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)
