"""Jobs that train on rare frauds and put the scores to use.

Frauds are about one event in a hundred, so a model can be trained on the events
as they are, with class-balancing weights, or on a class-balanced sample. All
jobs share the events, features and keyed split of the payment fraud model, and
judge by test events that are never weighted or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.functions.columns import ratio
from rareline.functions.hashing import uniform
from rareline.operators import evaluation, models, ranking
from rareline.plans.payments import payment_model_frame
from rareline.sources.storage import landed, materialize

STRATEGIES = ("natural", "weighted", "sampled")
#: Shares of the test events that can be investigated, in percent.
ALERT_BUDGETS = (0.1, 0.5, 1.0, 5.0, 10.0)


def training_rows(train: DataFrame, strategy: str, n_fraud: int, n_other: int) -> DataFrame:
    """The rows that a strategy trains on, with their ``weight``. 'weighted'
    gives both classes the same total weight; 'sampled' keeps each class at the
    other one's share, drawn by a hash of ``txn_id``."""
    n, fraud = n_fraud + n_other, F.col("label") == 1.0
    if strategy == "weighted" and n_fraud and n_other:
        return train.withColumn("weight", F.when(fraud, n / (2 * n_fraud)).otherwise(n / (2 * n_other)))
    if strategy == "sampled":
        share = F.when(fraud, n_other / n).otherwise(n_fraud / n) if n else F.lit(0.0)
        train = train.where(uniform("sample0", "txn_id") < share)
    return train.withColumn("weight", F.lit(1.0))


def class_sizes(rows: DataFrame) -> tuple[int, int]:
    """Frauds and other rows."""
    return tuple(rows.agg(F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)).first())


def fit_strategy(train: DataFrame, strategy: str, n_fraud: int, n_other: int) -> LogisticRegressionModel | None:
    """The fraud model of a strategy; none unless it trains on both classes."""
    rows = training_rows(train, strategy, n_fraud, n_other)
    if not (n_fraud and n_other) or (strategy == "sampled" and not all(class_sizes(rows))):
        return None
    return models.fit_logistic(rows, weight_col=None if strategy == "natural" else "weight")


def _scored(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    """The rows with ``score``, the probability of fraud; null without a model."""
    if model is None:
        return rows.withColumn("score", F.lit(None).cast("double"))
    return models.score(model, rows).withColumnRenamed("p_positive", "score")


def compare_strategies(frame: DataFrame, strategies: Sequence[str] = STRATEGIES) -> DataFrame:
    """Trains one model per strategy and judges all by the same test rows.

    ``frame`` has ``txn_id``, ``split``, ``features`` and ``label``. A strategy
    that finds only one class to train on predicts no fraud: it has no AUC."""
    train, test = (frame.where(F.col("split") == s) for s in ("train", "test"))
    sizes, (test_fraud, test_other) = class_sizes(train), class_sizes(test)
    fitted = models.parallel_map(lambda s: fit_strategy(train, s, *sizes), strategies)
    trained = [class_sizes(training_rows(train, s, *sizes)) for s in strategies]
    rows = [(s, sum(n), n[0], test_fraud + test_other, test_fraud) for s, n in zip(strategies, trained, strict=True)]
    counts = frame.sparkSession.createDataFrame(
        rows, "strategy string, n_train long, n_train_fraud long, n_test long, n_test_fraud long"
    )
    scored = None
    for strategy, model in zip(strategies, fitted, strict=True):
        own = _scored(model, test).select(F.lit(strategy).alias("strategy"), "score", "label")
        scored = own if scored is None else scored.unionByName(own)
    predicted, fraud = F.col("score") > 0.5, F.col("label") == 1.0
    hits = scored.groupBy("strategy").agg(F.count_if(predicted).alias("n_predicted"), F.count_if(predicted & fraud).alias("n_hit"))
    auc = evaluation.roc_auc(scored, "score", "label", by=["strategy"]).select("strategy", F.col("auc").alias("test_auc"))
    return evaluation.computed(
        counts.join(auc, "strategy", "left").join(hits, "strategy", "left").select(
            *counts.columns,
            "test_auc",
            ratio("n_hit", "n_predicted").alias("precision"),
            ratio("n_hit", "n_test_fraud").alias("recall"),
        )
    )


def payment_imbalance_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Compares training on all events as they are, with class-balancing weights
    and on a class-balanced sample: rows trained on, and ROC AUC, precision and
    recall on the same test events, fraud being predicted above 0.5."""
    frame = payment_model_frame(spark, folder).select("txn_id", "split", "features", "label")
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return compare_strategies(frame)
    finally:
        frame.unpersist()


def weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test events with the fraud probability of the class-weighted model as
    ``score``: ``txn_id, amount, score, is_fraud``. Written once, so that what
    follows neither reads the events nor fits again."""
    frame = payment_model_frame(spark, folder).select("txn_id", "split", "features", "label", "amount")
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = frame.where(F.col("split") == "train")
        model = fit_strategy(train, "weighted", *class_sizes(train))
        scored = _scored(model, frame.where(F.col("split") == "test"))
        return materialize(scored.select("txn_id", "amount", "score", F.col("label").cast("int").alias("is_fraud")), "scores")
    finally:
        frame.unpersist()


def alert_budgets(scored: DataFrame, budgets: Sequence[float], out_dir: str | None = None) -> DataFrame:
    """What is caught when only the highest-scored share of events can be
    investigated, for each of ``budgets`` in percent (shares are rounded up).

    Lands the ranked alerts of the largest budget. Ranks are numbered range by
    range, so no task sorts all events."""
    n_events, n_fraud = scored.agg(F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1)).first()
    alerts = {float(b): math.ceil(Fraction(str(b)) * n_events / 100) for b in budgets}
    ranked = ranking.numbered(scored, [F.col("score").desc_nulls_last(), F.col("txn_id").asc()])
    ranked = landed(ranked.where(F.col("rank") <= max(alerts.values())), "payment_alerts", out_dir)
    table = scored.sparkSession.createDataFrame(list(alerts.items()), "budget_percent double, n_alerts long")
    caught = ranked.where(F.col("is_fraud") == 1).join(F.broadcast(table), F.col("rank") <= F.col("n_alerts"))
    caught = caught.groupBy("budget_percent").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    n_caught = F.coalesce("n", F.lit(0)).cast("long")
    return table.join(caught, "budget_percent", "left").select(
        "budget_percent",
        "n_alerts",
        n_caught.alias("n_caught"),
        ratio(n_caught, "n_alerts").alias("precision"),
        ratio(n_caught, F.lit(n_fraud)).alias("recall"),
        F.coalesce("amount", F.lit(0.0)).alias("amount_caught"),
    )


def payment_alert_budget(
    spark: SparkSession, folder: str, budgets: Sequence[float] = ALERT_BUDGETS, out_dir: str | None = None
) -> DataFrame:
    """Frauds and money caught among the test events that the class-weighted
    model scores highest, for several budgets of investigations."""
    return alert_budgets(weighted_scores(spark, folder), budgets, out_dir)


def expected_losses(calibrating: DataFrame, rated: DataFrame) -> DataFrame:
    """Turns scores into probabilities that hold on ``calibrating`` and adds
    ``probability`` and ``expected_loss`` (times ``amount``) to ``rated``.

    The calibration is the rising function of the score that fits ``is_fraud``
    best, with straight lines between neighbouring scores. Without scored rows to
    calibrate on, both columns are null."""
    known = calibrating.dropna(subset=["score"]).select("score", F.col("is_fraud").cast("double").alias("label"))
    if known.isEmpty():
        return rated.withColumns({c: F.lit(None).cast("double") for c in ("probability", "expected_loss")})
    curve = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability").fit(known)
    return curve.transform(rated).withColumn("expected_loss", F.col("probability") * F.col("amount"))


def payment_expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Gives test events their probability of fraud and expected loss. The
    class-weighted model's scores are inflated; half of the test events, drawn by
    a hash, calibrate them and the other half is rated."""
    scored = weighted_scores(spark, folder)
    calibrates = uniform("calibrate", "txn_id") < 0.5
    rated = expected_losses(scored.where(calibrates), scored.where(~calibrates))
    return rated.select("txn_id", "amount", "score", "probability", "expected_loss", "is_fraud")
