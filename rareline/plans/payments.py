"""Jobs over the payment table: fraud model, evaluation and summaries.

An *event* is one ``txn_id``; resent copies count once and the event is
represented by its earliest-arriving copy (smallest ``ingest_ts``).
Transaction types are read trimmed and upper-cased.

Each job takes the session and the folder holding the tables and returns a
DataFrame. Where the result can be stated exactly in SQL, a ``*_SQL``
constant beside the job states it over views named after the tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.functions.columns import normalized_text, numeric_or_zero, ratio
from rareline.functions.hashing import uniform
from rareline.operators import dedup, evaluation, features, models, pipelines, prepare, ranking
from rareline.operators.models import parallel_map
from rareline.sources.storage import path_exists
from rareline.sources.tables import PAYMENTS, load_table

# Payment model inputs, in vector order.
PAYMENT_FEATURES = [
    "step",
    "amount",
    "oldbalance_org",
    "newbalance_orig",
    "oldbalance_dest",
    "newbalance_dest",
    "is_flagged_fraud",
]
PAYMENT_LABEL = "is_fraud"
# Transaction types that move money out of the paying account, and in.
OUTFLOW_TYPES = ["PAYMENT", "CASH_OUT", "TRANSFER", "DEBIT"]
INFLOW_TYPES = ["CASH_IN"]
KNOWN_TYPES = ["PAYMENT", "CASH_OUT", "CASH_IN", "TRANSFER", "DEBIT"]
TRAIN_SHARE = 0.8
LARGE_TRANSFER = 200000.0

# Earliest copy of every event, used by the SQL statements below.
EVENTS_CTE = """events AS (
  SELECT * FROM payment_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1
)"""


def uniform_sql(seed: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}::varchar), 1, 8))::bigint::double / 4294967296)"


def payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, PAYMENTS)


def payment_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: its earliest-arriving copy, as stored
    (``columns`` limits what is carried, and so what is scanned)."""
    return dedup.earliest_copy(payment_rows(spark, folder), "txn_id", "ingest_ts", columns)


def with_type(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_type", normalized_text("txn_type"))


def with_split(df: DataFrame, key: str = "txn_id", seed: str = "split", share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``split``: 'train' when uniform(seed, key) < share, else 'test'."""
    return df.withColumn("split", F.when(uniform(seed, key) < F.lit(share), "train").otherwise("test"))


# --------------------------------------------------------------------------
# Summaries
# --------------------------------------------------------------------------


def payment_fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events, frauds, fraud rate, total and fraud amount per normalized type."""
    ev = with_type(payment_events(spark, folder, ["txn_type", "amount", "is_fraud"]))
    is_fraud = F.col("is_fraud") == 1
    out = ev.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_fraud).alias("n_fraud"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(is_fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    return out.select(
        "txn_type", "n_events", "n_fraud", ratio("n_fraud", "n_events").alias("fraud_rate"), "total_amount", "fraud_amount"
    )


PAYMENT_FRAUD_RATE_BY_TYPE_SQL = f"""
WITH {EVENTS_CTE}
SELECT upper(trim(txn_type)) AS txn_type, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate,
       sum(amount)::DOUBLE AS total_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount
FROM events GROUP BY 1
"""


def payment_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events, frauds and amount per day of the window (day 1 = steps 1-24),
    by the event's step, whatever its arrival time."""
    ev = payment_events(spark, folder, ["step", "amount", "is_fraud"])
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int")
    return ev.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        F.sum("amount").alias("total_amount"),
    )


PAYMENT_DAILY_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT (floor((step - 1) / 24) + 1)::INTEGER AS day, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud, sum(amount)::DOUBLE AS total_amount
FROM events GROUP BY 1
"""


def payment_balance_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose new payer balance differs by more than 0.01 from the
    expected one: max(old - amount, 0) for outflows, old + amount for
    CASH_IN. Types outside both lists never mismatch."""
    ev = with_type(payment_events(spark, folder, ["txn_type", "amount", "oldbalance_org", "newbalance_orig"]))
    expected = (
        F.when(F.col("txn_type").isin(*OUTFLOW_TYPES), F.greatest(F.col("oldbalance_org") - F.col("amount"), F.lit(0.0)))
        .when(F.col("txn_type").isin(*INFLOW_TYPES), F.col("oldbalance_org") + F.col("amount"))
    )
    mismatch = F.abs(F.col("newbalance_orig") - expected) > F.lit(0.01)
    out = ev.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.coalesce(mismatch, F.lit(False))).alias("n_mismatch")
    )
    return out.select("txn_type", "n_events", "n_mismatch", ratio("n_mismatch", "n_events").alias("mismatch_rate"))


PAYMENT_BALANCE_MISMATCH_SQL = f"""
WITH {EVENTS_CTE}, t AS (
  SELECT upper(trim(txn_type)) AS txn_type, amount, oldbalance_org, newbalance_orig FROM events
), e AS (
  SELECT txn_type,
         CASE WHEN txn_type IN ('PAYMENT', 'CASH_OUT', 'TRANSFER', 'DEBIT') THEN greatest(oldbalance_org - amount, 0)
              WHEN txn_type = 'CASH_IN' THEN oldbalance_org + amount END AS expected,
         newbalance_orig FROM t
)
SELECT txn_type, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE abs(newbalance_orig - expected) > 0.01)::BIGINT AS n_mismatch,
       (count(*) FILTER (WHERE abs(newbalance_orig - expected) > 0.01))::DOUBLE / count(*) AS mismatch_rate
FROM e GROUP BY 1
"""


def top_destination_accounts(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The receiving accounts with the largest total amount received.

    The aggregation combines map-side, so the one very hot receiver is
    reduced inside each task before the shuffle; the top-k is taken per
    partition and merged (no global sort)."""
    ev = payment_events(spark, folder, ["name_dest", "amount", "is_fraud"]).where(F.col("name_dest").isNotNull())
    per_account = ev.groupBy("name_dest").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
    )
    ranked = ranking.top_k(per_account, [F.col("total_amount").desc(), F.col("name_dest").asc()], top_n)
    return ranked.select("rank", "name_dest", "n_events", "total_amount", "n_fraud")


TOP_DESTINATION_ACCOUNTS_SQL = f"""
WITH {EVENTS_CTE}, a AS (
  SELECT name_dest, count(*)::BIGINT AS n_events, sum(amount)::DOUBLE AS total_amount,
         count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud
  FROM events WHERE name_dest IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY total_amount DESC, name_dest ASC))::INTEGER AS rank,
       name_dest, n_events, total_amount, n_fraud
FROM a QUALIFY rank <= 10
"""


def payment_amount_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 100000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per type.

    Each value is an amount of the type whose rank among the type's n
    amounts is within n / accuracy of ceil(q * n) (Greenwald-Khanna
    summaries merged across tasks; memory bounded by ``accuracy``)."""
    ev = with_type(payment_events(spark, folder, ["txn_type", "amount"]))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = ev.groupBy("txn_type").agg(F.count(F.lit(1)).alias("n_events"), q.alias("_q"))
    return out.select(
        "txn_type", "n_events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


PAYMENT_AMOUNT_QUANTILES_SQL = f"""
WITH {EVENTS_CTE}, s AS (
  SELECT upper(trim(txn_type)) AS txn_type, count(*) AS n, list_sort(list(amount)) AS a FROM events GROUP BY 1
)
SELECT txn_type, n::BIGINT AS n_events,
       a[greatest(1, ceil(0.5 * n))::INTEGER] AS p50,
       a[greatest(1, ceil(0.9 * n))::INTEGER] AS p90,
       a[greatest(1, ceil(0.99 * n))::INTEGER] AS p99
FROM s
"""


def approx_distinct_accounts(spark: SparkSession, folder: str, rsd: float = 0.0125) -> DataFrame:
    """Rows per type (copies included, exact) and HyperLogLog++ estimates of
    the distinct paying and receiving accounts. At ``rsd`` 0.0125 Spark uses
    2^13 registers (standard error about 1.2%), so a 5% error bound lies more
    than four standard errors out; the sketch is fixed-size per group."""
    rows = with_type(payment_rows(spark, folder).select("txn_type", "name_orig", "name_dest"))
    return rows.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("name_orig", rsd).alias("orig_accounts"),
        F.approx_count_distinct("name_dest", rsd).alias("dest_accounts"),
    )


def drained_account_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """TRANSFER and CASH_OUT events that empty the paying account
    (old balance > 0, amount = old balance, new balance 0), and frauds among them."""
    ev = with_type(
        payment_events(spark, folder, ["txn_type", "amount", "oldbalance_org", "newbalance_orig", "is_fraud"])
    ).where(F.col("txn_type").isin("TRANSFER", "CASH_OUT"))
    drained = (F.col("oldbalance_org") > 0) & (F.col("amount") == F.col("oldbalance_org")) & (F.col("newbalance_orig") == 0)
    drained = F.coalesce(drained, F.lit(False))
    return ev.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(drained).alias("n_drained"),
        F.count_if(drained & (F.col("is_fraud") == 1)).alias("n_drained_fraud"),
    )


DRAINED_ACCOUNT_TRANSFERS_SQL = f"""
WITH {EVENTS_CTE}, t AS (
  SELECT upper(trim(txn_type)) AS txn_type, amount, oldbalance_org, newbalance_orig, is_fraud FROM events
)
SELECT txn_type, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE oldbalance_org > 0 AND amount = oldbalance_org AND newbalance_orig = 0)::BIGINT AS n_drained,
       count(*) FILTER (WHERE oldbalance_org > 0 AND amount = oldbalance_org AND newbalance_orig = 0
                        AND is_fraud = 1)::BIGINT AS n_drained_fraud
FROM t WHERE txn_type IN ('TRANSFER', 'CASH_OUT') GROUP BY 1
"""


def distinct_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payment row once (a resend with another arrival time
    stays a separate row)."""
    return dedup.distinct_rows(payment_rows(spark, folder))


DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment_txns"


def fraud_positive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment row labelled as fraud, copies kept (the filter is
    pushed into the Parquet scan)."""
    return prepare.filter_class(payment_rows(spark, folder), "is_fraud", 1)


FRAUD_POSITIVE_ROWS_SQL = "SELECT * FROM payment_txns WHERE is_fraud = 1"


def largest_payments_top20(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """The largest events by amount, ties by smaller ``txn_id``."""
    ev = payment_events(spark, folder, ["txn_type", "amount", "name_orig", "name_dest", "is_fraud"])
    ranked = ranking.top_k(ev, [F.col("amount").desc(), F.col("txn_id").asc()], top_n)
    return ranked.select("rank", "txn_id", "txn_type", "amount", "name_orig", "name_dest", "is_fraud")


LARGEST_PAYMENTS_TOP20_SQL = f"""
WITH {EVENTS_CTE}
SELECT (row_number() OVER (ORDER BY amount DESC, txn_id ASC))::INTEGER AS rank,
       txn_id, txn_type, amount, name_orig, name_dest, is_fraud
FROM events QUALIFY rank <= 20
"""


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per split (keyed 80/20 on ``txn_id``) and fraud class."""
    ev = with_split(payment_events(spark, folder, ["is_fraud"]))
    return ev.groupBy("split", "is_fraud").agg(F.count(F.lit(1)).alias("n_events"))


SPLIT_CLASS_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT CASE WHEN {uniform_sql('split', 'txn_id')} < 0.8 THEN 'train' ELSE 'test' END AS split,
       is_fraud, count(*)::BIGINT AS n_events
FROM events GROUP BY 1, 2
"""


def payments_balanced_sample(spark: SparkSession, folder: str, seed: str = "sample0") -> DataFrame:
    """One class-balanced sample of payment rows: negatives are kept at the
    positive share Np/N and positives at the negative share Nn/N (copies
    counted), drawn by a hash of ``txn_id`` so copies move together."""
    from rareline.operators import sampling

    return sampling.balanced_sample(payment_rows(spark, folder), "is_fraud", "txn_id", seed)


PAYMENTS_BALANCED_SAMPLE_SQL = f"""
WITH c AS (
  SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE AS np,
         (count(*) FILTER (WHERE is_fraud = 0))::DOUBLE AS nn FROM payment_txns
)
SELECT p.* FROM payment_txns p, c
WHERE (p.is_fraud = 0 AND {uniform_sql('sample0', 'p.txn_id')} < c.np / c.n)
   OR (p.is_fraud = 1 AND {uniform_sql('sample0', 'p.txn_id')} < c.nn / c.n)
"""


def payment_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's seven model features and label in long form:
    ``txn_id, position, feature, value, label`` (null read as 0.0; NaN is
    kept, although the model itself reads it as 0.0)."""
    ev = payment_events(spark, folder, PAYMENT_FEATURES + [PAYMENT_LABEL])
    return features.numeric_long_form(ev, "txn_id", PAYMENT_FEATURES, PAYMENT_LABEL)


def _long_sql(select_features: bool) -> str:
    parts = []
    for i, c in enumerate(PAYMENT_FEATURES):
        name = f"'{c}' AS feature, " if select_features else ""
        parts.append(
            f"SELECT txn_id, {i} AS position, {name}"
            f"coalesce({c}::DOUBLE, 0.0) AS value, "
            f"is_fraud::DOUBLE AS label FROM events"
        )
    return f"WITH {EVENTS_CTE}\n" + "\nUNION ALL\n".join(parts)


PAYMENT_FEATURE_VECTORS_SQL = _long_sql(True)


def positional_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors by position over the numeric projection of events: the last
    column (``is_fraud``) is the label and the seven before it the features."""
    ev = payment_events(spark, folder, PAYMENT_FEATURES + [PAYMENT_LABEL]).select(
        "txn_id", *PAYMENT_FEATURES, PAYMENT_LABEL
    )
    return features.positional_long_form(ev, "txn_id")


POSITIONAL_FEATURE_VECTORS_SQL = _long_sql(False)


# --------------------------------------------------------------------------
# Fraud model
# --------------------------------------------------------------------------


def payment_model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Events with ``split``, the assembled ``features`` vector (null and NaN
    read as 0) and a double ``label``. Logistic regression caches the
    training instances it needs; scoring reads the events again."""
    ev = with_split(payment_events(spark, folder, PAYMENT_FEATURES + [PAYMENT_LABEL]))
    return features.fill_and_assemble(ev, PAYMENT_FEATURES).select(
        "txn_id", "split", "features", F.col(PAYMENT_LABEL).cast("double").alias("label"), *PAYMENT_FEATURES
    )


def fit_payment_model(frame: DataFrame) -> LogisticRegressionModel:
    """The payment fraud model, fitted on the training split only."""
    return models.fit_logistic(frame.where(F.col("split") == "train"))


def payment_fraud_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fits the fraud model on the keyed 80% training split and reports, per
    split, the number of events, positives and the exact ROC AUC of the
    model's margin. When ``model_path`` is given the fitted model is saved
    there for later scoring (batch or streaming)."""
    events = payment_events(spark, folder, PAYMENT_FEATURES + [PAYMENT_LABEL])
    return pipelines.numeric_classifier(events, PAYMENT_FEATURES, PAYMENT_LABEL, "txn_id", TRAIN_SHARE, model_path)


def payment_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the fraud model per feature, raw and multiplied by the
    feature's training standard deviation, plus the intercept (position -1)."""
    frame = payment_model_frame(spark, folder).persist()
    try:
        model = fit_payment_model(frame)
        train = frame.where(F.col("split") == "train").select(*[numeric_or_zero(c).alias(c) for c in PAYMENT_FEATURES])
        sds = models.feature_std_devs(train, PAYMENT_FEATURES)
    finally:
        frame.unpersist()
    return models.coefficient_table(spark, model, PAYMENT_FEATURES, sds)


def payment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the test events with the fitted model: margin, probability of
    fraud and predicted class (1 above probability 0.5)."""
    frame = payment_model_frame(spark, folder)
    model = fit_payment_model(frame)
    test = frame.where(F.col("split") == "test")
    scored = models.score(model, test)
    return scored.select(
        "txn_id",
        "margin",
        F.col("p_positive").alias("probability"),
        F.col("predicted").alias("prediction"),
        F.col("label").cast("int").alias("is_fraud"),
    )


# Arrival time alone separates the compared windows, so the drift model leaves out the step.
DRIFT_FEATURES = [c for c in PAYMENT_FEATURES if c != "step"]


def model_drift(
    events: DataFrame, model_path: str, cut: str = "2026-03-17 00:00:00", most_shift: float = 0.1, most_rate_change: float = 0.01
) -> DataFrame:
    """Compares events that arrived before ``cut`` (baseline) with later ones
    per normalized type and for all events ('ALL'), to tell when the fraud
    model needs refitting: counts, fraud rates and the largest difference
    between the two windows' score distributions.

    The model is fitted on the baseline once later events have arrived, and
    kept in ``model_path``; later comparisons load it. Without frauds in the
    baseline there is no model and the shift is null."""
    spark = events.sparkSession
    later = F.col("ingest_ts") >= F.lit(cut).cast("timestamp_ntz")
    columns = ["txn_type", *DRIFT_FEATURES, PAYMENT_LABEL]
    events = with_type(events).withColumn("later", later).select("later", *columns).persist()
    try:
        frame = features.fill_and_assemble(events, DRIFT_FEATURES)
        model = None
        if path_exists(spark, f"{model_path}/metadata/_SUCCESS"):
            model = LogisticRegressionModel.load(model_path)
        elif not events.where("later").isEmpty() and not events.where(f"not later and {PAYMENT_LABEL} = 1").isEmpty():
            baseline = frame.where(f"not later and {PAYMENT_LABEL} is not null")
            model = models.fit_logistic(baseline.withColumn("label", F.col(PAYMENT_LABEL).cast("double")))
            model.write().save(model_path)
        scored = models.score(model, frame) if model else frame.withColumn("p_positive", F.lit(None).cast("double"))
        scored = scored.withColumn("txn_type", F.explode(F.array("txn_type", F.lit("ALL"))))
        fraud = F.col(PAYMENT_LABEL) == 1
        rates = scored.groupBy("txn_type").agg(
            F.count_if(~F.col("later")).alias("n_baseline"),
            F.count_if("later").alias("n_current"),
            F.count_if(~F.col("later") & fraud).alias("baseline_fraud"),
            F.count_if(F.col("later") & fraud).alias("current_fraud"),
        )
        shift = evaluation.score_shift(scored, "p_positive", "later", ["txn_type"]).withColumnRenamed("txn_type", "type")
        report = rates.join(shift, F.col("txn_type").eqNullSafe(F.col("type")), "left").select(
            "txn_type",
            "n_baseline",
            "n_current",
            ratio("baseline_fraud", "n_baseline").alias("baseline_fraud_rate"),
            ratio("current_fraud", "n_current").alias("current_fraud_rate"),
            "score_shift",
        )
        changed = F.abs(F.col("baseline_fraud_rate") - F.col("current_fraud_rate")) > most_rate_change
        no = F.lit(False)
        refit = F.coalesce(F.col("score_shift") > most_shift, no) | F.coalesce(changed, no)
        return evaluation.computed(report.withColumn("needs_refit", refit))
    finally:
        events.unpersist()


def payment_signed_coefficients(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """The fraud model's non-zero coefficients, positives by falling value
    then negatives from the most negative up, ranked; ``top_n`` keeps the
    first ranks."""
    from rareline.operators import reports

    coefs = payment_logistic_fit(spark, folder).where(F.col("position") >= 0)
    return reports.signed_coefficients(coefs, top_n=top_n)


def payment_cross_validated_auc(spark: SparkSession, folder: str, n_folds: int = 4, parallelism: int = 4) -> DataFrame:
    """Four-fold cross-validated ROC AUC: fold = floor(4 * uniform('fold',
    txn_id)); each fold is scored by a model fitted on the other folds.

    Up to ``parallelism`` fits run at once; each caches its own training
    rows, so lower it when memory is tighter than time."""
    ev = payment_events(spark, folder, PAYMENT_FEATURES + [PAYMENT_LABEL]).withColumn("fold", F.floor(F.lit(n_folds) * uniform("fold", "txn_id")).cast("int"))
    frame = features.fill_and_assemble(ev, PAYMENT_FEATURES).select(
        "txn_id", "fold", "features", F.col(PAYMENT_LABEL).cast("double").alias("label")
    ).persist()
    def fit_and_score(f: int) -> DataFrame:
        model = models.fit_logistic(frame.where(F.col("fold") != f))
        return models.score(model, frame.where(F.col("fold") == f)).select("fold", "margin", "label")

    # The folds' fits are independent Spark jobs: submit them concurrently.
    scored_folds = parallel_map(fit_and_score, range(n_folds), max_workers=parallelism)
    scored = scored_folds[0]
    for other in scored_folds[1:]:
        scored = scored.unionByName(other)
    try:
        auc = evaluation.computed(evaluation.roc_auc(scored, "margin", "label", by=["fold"]))
    finally:
        frame.unpersist()
    return auc.select("fold", "n_events", "n_positive", "auc")


def amount_roc_auc_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the amount alone as a fraud score, per normalized
    type and over all events ('ALL')."""
    ev = with_type(payment_events(spark, folder, ["txn_type", "amount", "is_fraud"]))
    both = ev.select(F.explode(F.array(F.col("txn_type"), F.lit("ALL"))).alias("txn_type"), "amount", "is_fraud")
    return evaluation.roc_auc(both, "amount", "is_fraud", by=["txn_type"])


AMOUNT_ROC_AUC_BY_TYPE_SQL = f"""
WITH {EVENTS_CTE}, g AS (
  SELECT upper(trim(txn_type)) AS txn_type, amount, is_fraud FROM events
  UNION ALL SELECT 'ALL', amount, is_fraud FROM events
), r AS (
  SELECT txn_type, is_fraud,
         rank() OVER (PARTITION BY txn_type ORDER BY amount)
           + (count(*) OVER (PARTITION BY txn_type, amount) - 1) / 2.0 AS mr
  FROM g
), s AS (
  SELECT txn_type, count(*)::BIGINT AS n_events, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_positive,
         sum(mr) FILTER (WHERE is_fraud = 1) AS rank_sum FROM r GROUP BY 1
)
SELECT txn_type, n_events, n_positive,
       CASE WHEN n_positive > 0 AND n_events > n_positive
            THEN (rank_sum - n_positive * (n_positive + 1) / 2.0) / (n_positive::DOUBLE * (n_events - n_positive)) END AS auc
FROM s
"""


def amount_binned_roc_auc(spark: SparkSession, folder: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC of the amount per type and overall, through at most
    ``num_bins`` thresholds per group instead of a full sort."""
    ev = with_type(payment_events(spark, folder, ["txn_type", "amount", "is_fraud"]))
    both = ev.select(F.explode(F.array(F.col("txn_type"), F.lit("ALL"))).alias("txn_type"), "amount", "is_fraud")
    return evaluation.roc_auc_binned(both, "amount", "is_fraud", by=["txn_type"], num_bins=num_bins, accuracy=10 * num_bins)


def payment_fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Events, frauds, fraud rate and amount per hour of day (step 1 is hour
    0), across the whole window: when in the day frauds concentrate."""
    ev = payment_events(spark, folder, ["step", "amount", "is_fraud"])
    hour = F.pmod(F.col("step") - 1, F.lit(24)).cast("int")
    out = ev.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        F.sum("amount").alias("total_amount"),
    )
    return out.select("hour", "n_events", "n_fraud", ratio("n_fraud", "n_events").alias("fraud_rate"), "total_amount")


PAYMENT_FRAUD_RATE_BY_HOUR_SQL = f"""
WITH {EVENTS_CTE}
SELECT ((step - 1) % 24)::INTEGER AS hour, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate, sum(amount)::DOUBLE AS total_amount
FROM events GROUP BY 1
"""


def payment_account_velocity(spark: SparkSession, folder: str, window_steps: int = 24) -> DataFrame:
    """Bursts per paying account: events and amount sent within any window of
    ``window_steps`` consecutive steps (a day), and the largest such window
    per account -- accounts drained in a burst stand out before the drain.

    Events are first reduced per (account, step) with map-side combine, so a
    hot account becomes at most one row per step (744 in the window) before
    the per-account range window runs; no account's rows meet in one task.
    Returns ``name_orig, n_events, total_amount, peak_events, peak_amount,
    peak_step`` (the last step of the first window reaching ``peak_events``).
    """
    from pyspark.sql import Window

    ev = payment_events(spark, folder, ["name_orig", "step", "amount"])
    per_step = ev.groupBy("name_orig", "step").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_a"))
    rolling = Window.partitionBy("name_orig").orderBy("step").rangeBetween(-(window_steps - 1), 0)
    windows = per_step.select(
        "name_orig", "step", "_n", "_a",
        F.sum("_n").over(rolling).alias("_wn"),
        F.sum("_a").over(rolling).alias("_wa"),
    )
    return windows.groupBy("name_orig").agg(
        F.sum("_n").alias("n_events"),
        F.sum("_a").alias("total_amount"),
        F.max("_wn").alias("peak_events"),
        F.max("_wa").alias("peak_amount"),
        F.min_by("step", F.struct(-F.col("_wn"), F.col("step"))).cast("int").alias("peak_step"),
    )


PAYMENT_ACCOUNT_VELOCITY_SQL = f"""
WITH {EVENTS_CTE}, s AS (
  SELECT name_orig, step, count(*) AS n, sum(amount) AS a FROM events GROUP BY 1, 2
), w AS (
  SELECT name_orig, step, n, a,
         sum(n) OVER (PARTITION BY name_orig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS wn,
         sum(a) OVER (PARTITION BY name_orig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS wa
  FROM s
)
SELECT name_orig, sum(n)::BIGINT AS n_events, sum(a)::DOUBLE AS total_amount, max(wn)::BIGINT AS peak_events,
       max(wa)::DOUBLE AS peak_amount, arg_min(step, (-wn, step))::INTEGER AS peak_step
FROM w GROUP BY 1
"""
