"""Baseline classifiers on ``pyspark.ml``: fitting, scoring and coefficients.

Logistic regression minimizes the (weighted) mean log loss plus
``reg / 2 * sum((w_j * s_j) ** 2)``, where ``s_j`` is the feature's (weighted)
sample standard deviation on the training rows: Spark's L2 penalty with
``standardization=True``. The intercept is not penalized and a constant
feature gets coefficient 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.sources.sql import from_rows


def fit_logistic(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = None,
    reg: float = 0.01,
    max_iter: int = 500,
    tol: float = 1e-9,
) -> LogisticRegressionModel:
    """Binary L2 logistic regression with an intercept."""
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        family="binomial",
        maxIter=max_iter,
        tol=tol,
    )
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr.fit(train)


def fit_naive_bayes(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    smoothing: float = 1.0,
    thresholds: Sequence[float] | None = (0.1, 1.0),
):
    """Multinomial naive Bayes. Features must be non-negative.

    Spark predicts the class with the largest ``p_c / threshold_c``; with
    thresholds (0.1, 1.0) class 1 needs ``p_1 > 10 * p_0``.
    """
    nb = NaiveBayes(featuresCol=features_col, labelCol=label_col, smoothing=smoothing, modelType="multinomial")
    if thresholds:
        nb = nb.setThresholds(list(thresholds))
    return nb.fit(train)


def fit_decision_tree(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 0,
):
    """Default classification tree: Gini impurity, depth 5, 32 bins."""
    tree = DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return tree.fit(train)


def score(model, df: DataFrame) -> DataFrame:
    """Adds ``margin`` (for logistic regression the linear score of class 1;
    for other models the difference of the two raw scores), ``p_positive``
    (probability of class 1) and integer ``predicted`` to ``df``."""
    out = model.transform(df)
    raw = vector_to_array(F.col(model.getRawPredictionCol()))
    prob = vector_to_array(F.col(model.getProbabilityCol()))
    return (
        out.withColumn("margin", raw[1] - raw[0] if not isinstance(model, LogisticRegressionModel) else raw[1])
        .withColumn("p_positive", prob[1])
        .withColumn("predicted", F.col(model.getPredictionCol()).cast("int"))
        .drop(model.getRawPredictionCol(), model.getProbabilityCol(), model.getPredictionCol())
    )


def coefficient_table(
    spark: SparkSession,
    model: LogisticRegressionModel,
    feature_names: Sequence[str] | None = None,
    std_devs: Sequence[float] | None = None,
) -> DataFrame:
    """One row per feature (position 0..) and one row ``intercept`` (position
    -1): ``position, feature, coefficient, std_coefficient``. The table is
    sized by the number of features; without names a
    feature is called by its position."""
    coefs = model.coefficients.toArray().tolist()
    feature_names = feature_names or [str(i) for i in range(len(coefs))]
    if len(coefs) != len(feature_names):
        raise ValueError(f"{len(feature_names)} names for {len(coefs)} coefficients")
    sds = list(std_devs) if std_devs is not None else [None] * len(coefs)
    rows = [(-1, "intercept", float(model.intercept), float(model.intercept))]
    for i, (name, c, s) in enumerate(zip(feature_names, coefs, sds)):
        rows.append((i, name, float(c), None if s is None else float(c) * float(s)))
    return from_rows(spark, rows, "position int, feature string, coefficient double, std_coefficient double")


def feature_std_devs(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Sample standard deviation of each column, in one aggregation."""
    row = df.agg(*[F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(columns)]).first()
    return [0.0 if row[f"_s{i}"] is None else float(row[f"_s{i}"]) for i in range(len(columns))]


def parallel_map(fn: Callable, items: Iterable, max_workers: int = 4) -> list:
    """Applies ``fn`` to each item from driver threads, so that independent
    fits (folds, competing models) run as concurrent Spark jobs sharing the
    cluster, as ``CrossValidator(parallelism=...)`` does. Results keep the
    order of ``items``."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
