"""Jobs over the auto-insurance claims table: cleaning, profiles, category
codes, mixed-type feature vectors and three baseline fraud classifiers.

A *claim* is one distinct row (exact copies count once; copies share the
policy number). The label is ``fraud_reported``: 'Y' is 1, 'N' is 0, and rows
with any other value are left out of modelling. Claims are split 70/30 by a
hash of the policy number, so a policy always lands in the same split.

Features: the text columns as category codes (most frequent value 0, ties by
value, null read as 'NONE'), then the numeric columns in table order with
null read as 0; identifiers, dates and the empty trailing column are left
out. Codes are learned on training rows only; unseen values take the next
free code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.functions.columns import ratio
from rareline.operators import dedup, evaluation, features, models, pipelines, prepare, profile, reports, rules, sampling
from rareline.operators.medians import medians
from rareline.sources.tables import CLAIMS, load_table

LABEL = "fraud_reported"
POSITIVE = "Y"
NEGATIVE = "N"
KEY = "policy_number"
# Left out of the features whatever their type: identifiers, dates, junk.
EXCLUDED = ["policy_number", "policy_bind_date", "insured_zip", "incident_location", "incident_date", "trailing_empty"]
DATE_COLUMNS = ["policy_bind_date", "incident_date"]
TRAIN_SHARE = 0.7
# Text feature columns of the claims table, in table order.
CATEGORY_COLUMNS = [
    "policy_state", "policy_csl", "insured_sex", "insured_education_level", "insured_occupation",
    "insured_hobbies", "insured_relationship", "incident_type", "collision_type", "incident_severity",
    "authorities_contacted", "incident_state", "incident_city", "property_damage",
    "police_report_available", "auto_make", "auto_model",
]
# Numeric feature columns of the claims table, in table order.
NUMERIC_COLUMNS = [
    "months_as_customer", "age", "policy_deductable", "policy_annual_premium", "umbrella_limit",
    "capital_gains", "capital_loss", "incident_hour_of_the_day", "number_of_vehicles_involved",
    "bodily_injuries", "witnesses", "total_claim_amount", "injury_claim", "property_claim",
    "vehicle_claim", "auto_year",
]


def claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, CLAIMS)


def labelled_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct claims with a valid label, plus ``label`` as 1.0/0.0."""
    rows = dedup.distinct_rows(claim_rows(spark, folder)).where(F.col(LABEL).isin(POSITIVE, NEGATIVE))
    return rows.withColumn("label", F.when(F.col(LABEL) == POSITIVE, 1.0).otherwise(0.0))


def feature_roles(df: DataFrame) -> tuple[list[str], list[str]]:
    return features.split_roles(df, LABEL, EXCLUDED + ["label", "split"])


def uniform_sql(seed: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}::varchar), 1, 8))::bigint::double / 4294967296)"


_VALID_SQL = f"SELECT DISTINCT * FROM insurance_claims WHERE fraud_reported IN ('Y', 'N')"


# --------------------------------------------------------------------------
# Cleaning, profiles and checks
# --------------------------------------------------------------------------


def claims_date_text_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Per row (copies included): policy number, the two dates as
    'yyyy-MM-dd' text and the label as 1/0 (null for anything else)."""
    rows = claim_rows(spark, folder)
    return rows.select(
        KEY,
        prepare.date_text("policy_bind_date").alias("policy_bind_date"),
        prepare.date_text("incident_date").alias("incident_date"),
        prepare.coded_label(LABEL, POSITIVE, NEGATIVE).alias("fraud_label"),
    )


CLAIMS_DATE_TEXT_CAST_SQL = """
SELECT policy_number, strftime(policy_bind_date, '%Y-%m-%d') AS policy_bind_date,
       strftime(incident_date, '%Y-%m-%d') AS incident_date,
       CASE WHEN fraud_reported = 'Y' THEN 1 WHEN fraud_reported = 'N' THEN 0 END::INTEGER AS fraud_label
FROM insurance_claims
"""


def claims_imbalance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of rows per label value as stored (null its own class)
    and the table's column count."""
    return profile.imbalance_report(claim_rows(spark, folder), LABEL)


CLAIMS_IMBALANCE_REPORT_SQL = """
SELECT fraud_reported AS label, count(*)::BIGINT AS n_rows,
       100.0 * count(*) / (SELECT count(*) FROM insurance_claims) AS percent,
       (SELECT count(*) FROM (DESCRIBE insurance_claims))::INTEGER AS n_columns
FROM insurance_claims GROUP BY 1
"""


def claims_completeness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null values per column of the raw claims table."""
    return profile.completeness_profile(claim_rows(spark, folder))


# All columns of the raw claims table, in stored order.
CLAIMS_COLUMNS = (
    ["months_as_customer", "age", "policy_number", "policy_bind_date", "policy_state", "policy_csl",
     "policy_deductable", "policy_annual_premium", "umbrella_limit", "insured_zip", "insured_sex",
     "insured_education_level", "insured_occupation", "insured_hobbies", "insured_relationship",
     "capital_gains", "capital_loss", "incident_date", "incident_type", "collision_type",
     "incident_severity", "authorities_contacted", "incident_state", "incident_city",
     "incident_location", "incident_hour_of_the_day", "number_of_vehicles_involved", "property_damage",
     "bodily_injuries", "witnesses", "police_report_available", "total_claim_amount", "injury_claim",
     "property_claim", "vehicle_claim", "auto_make", "auto_model", "auto_year", "fraud_reported",
     "trailing_empty"]
)


# Declared types of the raw claims columns, in stored order.
CLAIMS_SCHEMA = (
    "months_as_customer int, age int, policy_number bigint, policy_bind_date date, policy_state string, "
    "policy_csl string, policy_deductable int, policy_annual_premium double, umbrella_limit bigint, "
    "insured_zip int, insured_sex string, insured_education_level string, insured_occupation string, "
    "insured_hobbies string, insured_relationship string, capital_gains int, capital_loss int, "
    "incident_date date, incident_type string, collision_type string, incident_severity string, "
    "authorities_contacted string, incident_state string, incident_city string, incident_location string, "
    "incident_hour_of_the_day int, number_of_vehicles_involved int, property_damage string, "
    "bodily_injuries int, witnesses int, police_report_available string, total_claim_amount bigint, "
    "injury_claim bigint, property_claim bigint, vehicle_claim bigint, auto_make string, auto_model string, "
    "auto_year int, fraud_reported string, trailing_empty string"
)


def _claims_profile_sql() -> str:
    unpivot = " UNION ALL ".join(f"SELECT '{c}' AS feature, count({c}) AS nn, count(*) AS n FROM insurance_claims" for c in CLAIMS_COLUMNS)
    return f"""
WITH u AS ({unpivot})
SELECT feature, nn::DOUBLE / n AS completeness, 1 - nn::DOUBLE / n AS null_fraction,
       (row_number() OVER (ORDER BY nn::DOUBLE / n, feature))::INTEGER AS rank
FROM u
"""


CLAIMS_COMPLETENESS_PROFILE_SQL = _claims_profile_sql()


def claims_fraud_rate_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, frauds, fraud rate and total claimed amount per severity."""
    rows = labelled_claims(spark, folder)
    out = rows.groupBy("incident_severity").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(F.col(LABEL) == POSITIVE).alias("n_fraud"),
        F.sum("total_claim_amount").cast("long").alias("total_claim_amount"),
    )
    return out.select("incident_severity", "n_claims", "n_fraud", ratio("n_fraud", "n_claims").alias("fraud_rate"), "total_claim_amount")


CLAIMS_FRAUD_RATE_BY_SEVERITY_SQL = f"""
WITH v AS ({_VALID_SQL})
SELECT incident_severity, count(*)::BIGINT AS n_claims, count(*) FILTER (WHERE fraud_reported = 'Y')::BIGINT AS n_fraud,
       (count(*) FILTER (WHERE fraud_reported = 'Y'))::DOUBLE / count(*) AS fraud_rate,
       sum(total_claim_amount)::BIGINT AS total_claim_amount
FROM v GROUP BY 1
"""


def claims_amount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose total differs from the sum of its three parts."""
    rows = claim_rows(spark, folder).select(KEY, "total_claim_amount", "injury_claim", "property_claim", "vehicle_claim").distinct()
    parts = F.col("injury_claim") + F.col("property_claim") + F.col("vehicle_claim")
    return rows.where(F.col("total_claim_amount") != parts).select(
        KEY, "total_claim_amount", parts.alias("parts_sum"), (F.col("total_claim_amount") - parts).alias("difference")
    )


CLAIMS_AMOUNT_CONSISTENCY_SQL = """
SELECT DISTINCT policy_number, total_claim_amount, injury_claim + property_claim + vehicle_claim AS parts_sum,
       total_claim_amount - (injury_claim + property_claim + vehicle_claim) AS difference
FROM insurance_claims WHERE total_claim_amount <> injury_claim + property_claim + vehicle_claim
"""


def claims_bound_after_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose policy was bound after the incident, with the gap in days."""
    rows = claim_rows(spark, folder).select(KEY, "policy_bind_date", "incident_date").distinct()
    return rows.where(F.col("policy_bind_date") > F.col("incident_date")).select(
        KEY, "policy_bind_date", "incident_date", F.datediff("policy_bind_date", "incident_date").alias("days_after")
    )


CLAIMS_BOUND_AFTER_INCIDENT_SQL = """
SELECT DISTINCT policy_number, policy_bind_date, incident_date,
       date_diff('day', incident_date, policy_bind_date)::INTEGER AS days_after
FROM insurance_claims WHERE policy_bind_date > incident_date
"""


def feature_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of each claims column for encoding, from the schema alone."""
    return features.column_roles(claim_rows(spark, folder), LABEL, EXCLUDED)


FEATURE_COLUMN_ROLES_SQL = f"""
WITH d AS (SELECT column_name, column_type, row_number() OVER () AS position FROM (DESCRIBE insurance_claims))
SELECT column_name, position::INTEGER AS position,
       CASE WHEN column_type = 'VARCHAR' THEN 'categorical'
            WHEN column_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'skipped'
            ELSE 'numeric' END AS role
FROM d WHERE column_name NOT IN ({", ".join(repr(c) for c in EXCLUDED + [LABEL])})
"""


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test assignment per distinct policy number (70/30 by hash)."""
    keys = claim_rows(spark, folder).select(KEY).distinct()
    return sampling.keyed_split(keys, KEY, TRAIN_SHARE, "split")


KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT DISTINCT policy_number, CASE WHEN {uniform_sql('split', 'policy_number')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM insurance_claims
"""


def category_index_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Code dictionary of the 17 text feature columns over all rows."""
    rows = claim_rows(spark, folder)
    cats, _ = feature_roles(rows)
    return features.category_dictionary(rows, cats).select("column_name", "value", "n_rows", "code")


def _dictionary_sql(source: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, coalesce({c}, 'NONE') AS value FROM {source}" for c in CATEGORY_COLUMNS
    )
    return f"""
WITH l AS ({parts}), c AS (SELECT column_name, value, count(*)::BIGINT AS n_rows FROM l GROUP BY 1, 2)
SELECT column_name, value, n_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value::BLOB ASC) - 1)::INTEGER AS code
FROM c
"""


CATEGORY_INDEX_DICTIONARY_SQL = _dictionary_sql("insurance_claims")


def label_index_map(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric labels for the label values: by frequency and by 'Y'."""
    return features.label_index_map(claim_rows(spark, folder), LABEL, POSITIVE)


LABEL_INDEX_MAP_SQL = """
WITH c AS (SELECT fraud_reported AS value, count(*)::BIGINT AS n_rows FROM insurance_claims
           WHERE fraud_reported IS NOT NULL GROUP BY 1)
SELECT value, n_rows, (row_number() OVER (ORDER BY n_rows DESC, value) - 1)::DOUBLE AS freq_label,
       CASE WHEN value = 'Y' THEN 1.0 ELSE 0.0 END AS positive_label
FROM c
"""


def claims_category_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, frauds and fraud rate per category column and value."""
    rows = labelled_claims(spark, folder)
    cats, _ = feature_roles(rows)
    long = features.long_values(rows.select(LABEL, *cats), cats)
    out = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_if(F.col(LABEL) == POSITIVE).alias("n_fraud")
    )
    return out.select("column_name", "value", "n_claims", "n_fraud", ratio("n_fraud", "n_claims").alias("fraud_rate"))


def _fraud_rates_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, coalesce({c}, 'NONE') AS value, fraud_reported FROM v" for c in CATEGORY_COLUMNS
    )
    return f"""
WITH v AS ({_VALID_SQL}), l AS ({parts})
SELECT column_name, value, count(*)::BIGINT AS n_claims, count(*) FILTER (WHERE fraud_reported = 'Y')::BIGINT AS n_fraud,
       (count(*) FILTER (WHERE fraud_reported = 'Y'))::DOUBLE / count(*) AS fraud_rate
FROM l GROUP BY 1, 2
"""


CLAIMS_CATEGORY_FRAUD_RATES_SQL = _fraud_rates_sql()


def clean_claims(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): distinct rows without the empty trailing column,
    dates rendered as 'yyyy-MM-dd' text; rows whose label is not exactly
    'Y' or 'N' go to quarantine with a ``reason``."""
    body = raw.drop("trailing_empty")
    body = body.select(*[prepare.date_text(c).alias(c) if c in DATE_COLUMNS else F.col(c) for c in body.columns])
    body = dedup.distinct_rows(body)
    valid = F.coalesce(F.col(LABEL).isin(POSITIVE, NEGATIVE), F.lit(False))
    clean = body.where(valid)
    reason = F.when(F.col(LABEL).isNull(), "null_label").otherwise("bad_label")
    quarantined = body.where(~valid).withColumn("reason", reason)
    return clean, quarantined


def land_claims(raw: DataFrame, out_dir: str) -> DataFrame:
    """Cleans raw claims and lands clean rows and quarantined rows (with a
    reason) in their own Parquet folders under ``out_dir``. Returns the
    clean table as written."""
    from rareline.sources.files import write_parquet

    clean, quarantined = clean_claims(raw)
    write_parquet(clean, f"{out_dir}/clean")
    write_parquet(quarantined, f"{out_dir}/quarantine")
    return raw.sparkSession.read.parquet(f"{out_dir}/clean")


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw claims CSV files with a header, read with the declared schema
    (identifiers stay exact, dates are dates, the empty trailing column is
    text)."""
    from rareline.sources.files import read_csv

    return read_csv(spark, path, CLAIMS_SCHEMA)


def claims_file_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the raw claims and lands them: clean rows and quarantined rows
    (with a reason) each in their own Parquet folder under ``out_dir`` (a
    fresh folder by default). Returns the clean table as written. (For CSV
    input use :func:`read_claims_csv` and :func:`land_claims`.)"""
    from rareline.sources.storage import output_dir

    target = out_dir or output_dir(spark, "claims_file_ingest")
    return land_claims(claim_rows(spark, folder), target)


def _ingest_sql() -> str:
    cols = []
    for c in ["months_as_customer", "age", "policy_number", "policy_bind_date", "policy_state", "policy_csl",
              "policy_deductable", "policy_annual_premium", "umbrella_limit", "insured_zip", "insured_sex",
              "insured_education_level", "insured_occupation", "insured_hobbies", "insured_relationship",
              "capital_gains", "capital_loss", "incident_date", "incident_type", "collision_type",
              "incident_severity", "authorities_contacted", "incident_state", "incident_city",
              "incident_location", "incident_hour_of_the_day", "number_of_vehicles_involved", "property_damage",
              "bodily_injuries", "witnesses", "police_report_available", "total_claim_amount", "injury_claim",
              "property_claim", "vehicle_claim", "auto_make", "auto_model", "auto_year", "fraud_reported"]:
        cols.append(f"strftime({c}, '%Y-%m-%d') AS {c}" if c in DATE_COLUMNS else c)
    return "SELECT DISTINCT " + ", ".join(cols) + " FROM insurance_claims WHERE fraud_reported IN ('Y', 'N')"


CLAIMS_FILE_INGEST_SQL = _ingest_sql()


# --------------------------------------------------------------------------
# Feature vectors
# --------------------------------------------------------------------------


def claims_mixed_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's 33-feature vector in long form with its label; codes come
    from the dictionary over the whole table (copies included)."""
    raw = claim_rows(spark, folder)
    cats, nums = feature_roles(raw)
    encoder = features.fit_encoder(raw, cats, nums)
    claims = labelled_claims(spark, folder)
    encoded = encoder.transform(claims)
    return features.vector_long_form(encoded, KEY, "features", cats + nums, "label")


def _vectors_sql() -> str:
    dictionary = _dictionary_sql("insurance_claims")
    parts = []
    for i, c in enumerate(CATEGORY_COLUMNS):
        parts.append(
            f"SELECT v.policy_number, {i} AS position, '{c}' AS feature, d.code::DOUBLE AS value, v.label FROM v "
            f"JOIN d ON d.column_name = '{c}' AND d.value = coalesce(v.{c}, 'NONE')"
        )
    for j, c in enumerate(NUMERIC_COLUMNS):
        parts.append(
            f"SELECT policy_number, {len(CATEGORY_COLUMNS) + j} AS position, '{c}' AS feature, "
            f"CASE WHEN isnan({c}::DOUBLE) THEN 0.0 ELSE coalesce({c}::DOUBLE, 0.0) END AS value, label FROM v"
        )
    return f"""
WITH d AS ({dictionary}),
v AS (SELECT *, CASE WHEN fraud_reported = 'Y' THEN 1.0 ELSE 0.0 END AS label FROM ({_VALID_SQL}))
{" UNION ALL ".join(parts)}
"""


CLAIMS_MIXED_FEATURE_VECTORS_SQL = _vectors_sql()


# --------------------------------------------------------------------------
# Classifiers
# --------------------------------------------------------------------------


def claims_models(spark: SparkSession, folder: str, persist: bool = True) -> pipelines.MixedModels:
    """The encoded claims with their split and fitted encoder."""
    return pipelines.MixedModels(labelled_claims(spark, folder), KEY, [*EXCLUDED, LABEL], TRAIN_SHARE, persist)


def claims_classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression, naive Bayes and a decision tree on the encoded
    claims: training and test sizes, test positives and test ROC AUC."""
    return pipelines.compare_classifiers(labelled_claims(spark, folder), KEY, [*EXCLUDED, LABEL], TRAIN_SHARE)


def claims_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes on the never-negative features; per test
    claim the posterior of fraud and the prediction under thresholds
    (0.1, 1.0): fraud only when P(1) > 10 P(0)."""
    m = claims_models(spark, folder, persist=False)
    _, nb_train, nb_test = m.with_counts()
    nb = models.fit_naive_bayes(nb_train, features_col="nb_features")
    scored = models.score(nb, nb_test)
    p = F.col("p_positive")
    return scored.select(
        KEY, p.alias("p_fraud"), F.when(p / F.lit(1.0) > (F.lit(1.0) - p) / F.lit(0.1), 1).otherwise(0).alias("prediction")
    )


def claims_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Default classification tree (Gini, depth 5, 32 bins; codes as
    ordinals); per test claim the fraud probability, prediction and label."""
    m = claims_models(spark, folder, persist=False)
    tree = models.fit_decision_tree(m.train)
    scored = models.score(tree, m.test)
    return scored.select(KEY, F.col("p_positive").alias("p_fraud"), F.col("predicted").alias("prediction"), F.col("label").cast("int").alias("label"))


def claims_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the claims logistic model, one row per feature."""
    m = claims_models(spark, folder)
    try:
        lr = models.fit_logistic(m.train)
        table = models.coefficient_table(spark, lr, m.names).where(F.col("position") >= 0)
        rows = table.collect()
        schema = table.schema
    finally:
        m.close()
    return spark.createDataFrame(rows, schema)


def claims_coefficients_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative logistic coefficients side by side by falling
    magnitude; feature names with spaces for underscores."""
    coefs = claims_logistic_coefficients(spark, folder).select(
        F.regexp_replace("feature", "_", " ").alias("feature"), "coefficient"
    )
    return reports.coefficients_side_by_side(coefs)


def claims_weighted_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression with class-balancing weights N / (2 n_c) on the
    training rows; per feature (and the intercept, position -1) its
    coefficient, with the test ROC AUC on every row."""
    m = claims_models(spark, folder)
    try:
        weighted = profile.with_class_weights(m.train, "label", "weight")
        lr = models.fit_logistic(weighted, weight_col="weight")
        auc = evaluation.roc_auc(models.score(lr, m.test), "margin", "label").first()["auc"]
        table = models.coefficient_table(spark, lr, m.names)
        rows = table.collect()
    finally:
        m.close()
    out = spark.createDataFrame(rows, table.schema)
    return out.select("position", "feature", "coefficient", F.lit(auc).cast("double").alias("test_auc"))


def claims_category_information_value(spark: SparkSession, folder: str, smoothing: float = 0.5) -> DataFrame:
    """Weight of evidence of every category value for reported fraud, and
    the information value of its column, to rank text predictors before
    encoding. With V values in a column, frauds F and legitimate claims L:

        woe = ln(((n_fraud + a) / (F + a V)) / ((n_legit + a) / (L + a V)))
        iv  = sum over the column's values of (fraud share - legit share) * woe

    with ``a`` = ``smoothing`` keeping empty cells finite. Over distinct
    claims labelled 'Y' or 'N'; null read as 'NONE'."""
    rows = labelled_claims(spark, folder)
    cats, _ = feature_roles(rows)
    long = features.long_values(rows.select(LABEL, *cats), cats)
    cells = long.groupBy("column_name", "value").agg(
        F.count_if(F.col(LABEL) == POSITIVE).alias("n_fraud"), F.count_if(F.col(LABEL) == NEGATIVE).alias("n_legit")
    )
    from pyspark.sql import Window

    col_w = Window.partitionBy("column_name")
    a = F.lit(smoothing)
    n_values = F.count(F.lit(1)).over(col_w)
    fraud_share = (F.col("n_fraud") + a) / (F.sum("n_fraud").over(col_w) + a * n_values)
    legit_share = (F.col("n_legit") + a) / (F.sum("n_legit").over(col_w) + a * n_values)
    scored = cells.select(
        "column_name", "value", "n_fraud", "n_legit",
        F.log(fraud_share / legit_share).alias("woe"),
        ((fraud_share - legit_share) * F.log(fraud_share / legit_share)).alias("_iv_part"),
    )
    return scored.select(
        "column_name", "value", "n_fraud", "n_legit", "woe", F.sum("_iv_part").over(col_w).alias("information_value")
    )


def _information_value_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, coalesce({c}, 'NONE') AS value, fraud_reported FROM v" for c in CATEGORY_COLUMNS
    )
    return f"""
WITH v AS ({_VALID_SQL}), l AS ({parts}),
c AS (SELECT column_name, value, count(*) FILTER (WHERE fraud_reported = 'Y')::BIGINT AS n_fraud,
             count(*) FILTER (WHERE fraud_reported = 'N')::BIGINT AS n_legit FROM l GROUP BY 1, 2),
s AS (SELECT *, (n_fraud + 0.5) / (sum(n_fraud) OVER w + 0.5 * count(*) OVER w) AS fs,
                (n_legit + 0.5) / (sum(n_legit) OVER w + 0.5 * count(*) OVER w) AS ls
      FROM c WINDOW w AS (PARTITION BY column_name))
SELECT column_name, value, n_fraud, n_legit, ln(fs / ls) AS woe,
       sum((fs - ls) * ln(fs / ls)) OVER (PARTITION BY column_name) AS information_value
FROM s
"""


CLAIMS_CATEGORY_INFORMATION_VALUE_SQL = _information_value_sql()


# Amounts of a claim that are compared with those of similar incidents.
CLAIM_PARTS = ["injury_claim", "property_claim", "vehicle_claim"]


def peer_outliers(claims: DataFrame, peers: list[str], parts: list[str], keep: list[str]) -> DataFrame:
    """How far the amounts ``parts`` of each claim stand out from its peers, the
    claims that agree on the columns ``peers``.

    A part's deviation is its distance from the peers' median in units of the
    median distance; parts whose median distance is 0 are skipped. Returns
    ``keep``, ``n_peers``, the largest deviation as ``outlier_score`` and the
    part that gives it as ``outlier_part`` (the first of equals)."""
    rows = claims.select(*keep, F.struct(*peers).alias("peers"), *(F.col(c).cast("double").alias(f"_{c}") for c in parts))
    amounts = [f"_{c}" for c in parts]
    middle = medians(rows, "peers", amounts).toDF("peers", *(f"{c}_median" for c in amounts))
    sizes = rows.groupBy("peers").agg(F.count(F.lit(1)).alias("n_peers"))
    rows = rows.join(middle, "peers").withColumns({c: F.abs(F.col(c) - F.col(f"{c}_median")) for c in amounts})
    spread = medians(rows, "peers", amounts).toDF("peers", *(f"{c}_spread" for c in amounts))
    rows = rows.join(spread, "peers").join(sizes, "peers")
    rows = rows.withColumns({c: ratio(c, f"{c}_spread") for c in amounts}).withColumn("outlier_score", F.greatest(*amounts))
    part = F.coalesce(*(F.when(F.col(f"_{c}") == F.col("outlier_score"), F.lit(c)) for c in parts))
    first, *others = keep
    return rows.select(first, "n_peers", "outlier_score", part.alias("outlier_part"), *others)


def claims_peer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each claim by how far its amounts stand out from those of claims
    with the same incident type and severity. The label takes no part; it is
    returned to judge the scores by."""
    peers = ["incident_type", "incident_severity"]
    claims = dedup.distinct_rows(claim_rows(spark, folder).select(KEY, LABEL, *peers, *CLAIM_PARTS))
    return peer_outliers(claims, peers, CLAIM_PARTS, [KEY, LABEL])


def _peer_outliers_sql() -> str:
    over = "OVER (PARTITION BY incident_type, incident_severity)"
    middle = ", ".join(f"abs({c} - median({c}) {over}) AS {c}" for c in CLAIM_PARTS)
    deviation = ", ".join(f"{c} / nullif(median({c}) {over}, 0) AS {c}" for c in CLAIM_PARTS)
    part = " ".join(f"WHEN {c} = greatest({', '.join(CLAIM_PARTS)}) THEN '{c}'" for c in CLAIM_PARTS)
    return f"""
WITH c AS (
  SELECT DISTINCT policy_number, fraud_reported, incident_type, incident_severity, {", ".join(CLAIM_PARTS)} FROM insurance_claims
), m AS (
  SELECT policy_number, fraud_reported, incident_type, incident_severity, count(*) {over} AS n_peers, {middle} FROM c
), d AS (
  SELECT policy_number, fraud_reported, n_peers, {deviation} FROM m
)
SELECT policy_number, n_peers::BIGINT AS n_peers, greatest({", ".join(CLAIM_PARTS)})::DOUBLE AS outlier_score,
       CASE {part} END AS outlier_part, fraud_reported FROM d
"""


CLAIMS_PEER_OUTLIERS_SQL = _peer_outliers_sql()


def claims_fraud_rules(
    spark: SparkSession, folder: str, most_conditions: int = 3, least_share: float = 0.01, least_lift: float = 2
) -> DataFrame:
    """Readable rules for investigators: combinations of claim properties that
    cover at least 1% of the claims, with at least twice the fraud rate of all
    claims and a higher one than any shorter rule they contain."""
    claims = dedup.distinct_rows(claim_rows(spark, folder).select(KEY, LABEL, *CATEGORY_COLUMNS))
    claims = claims.where(F.col(LABEL).isin(POSITIVE, NEGATIVE)).withColumn("fraud", F.col(LABEL) == POSITIVE)
    found = rules.concentrated_rules(claims, CATEGORY_COLUMNS, "fraud", most_conditions, least_share, least_lift)
    return found.toDF("rule", "n_conditions", "n_claims", "n_fraud", "fraud_rate", "lift")
