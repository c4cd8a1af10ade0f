"""The classifier and training-set pipelines run over tables of any kind: what
differs between tables is given as a few names."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.operators import pipelines
from rareline.sources.storage import output_dir
from rareline.sources.tables import CLAIMS, PAYMENTS, load_table


class Target(NamedTuple):
    """What to learn from a table."""

    table: str
    label: str
    positive: object
    key: str
    exclude: tuple[str, ...]


TARGETS = (
    Target(PAYMENTS, "is_fraud", 1, "txn_id", ("name_orig", "name_dest", "ingest_ts")),
    Target(CLAIMS, "fraud_reported", "Y", "policy_number", ("insured_zip", "incident_location", "trailing_empty")),
)


def any_table_classifier(spark: SparkSession, folder: str, targets: Sequence[Target] = TARGETS) -> DataFrame:
    """Trains, tests and explains a rare-event classifier on each of the given
    tables: a coefficient per feature, with training and test sizes and the test
    ROC AUC. Needs only the names of label, positive value, row key and columns
    to leave out."""
    out = None
    for t in targets:
        report = pipelines.describe_classifier(load_table(spark, folder, t.table), t.label, t.positive, t.key, t.exclude)
        report = report.select(F.lit(t.table).alias("table_name"), "*")
        out = report if out is None else out.unionByName(report)
    return out


def two_table_training_set(
    spark: SparkSession,
    folder: str,
    left: str = "customer",
    right: str = "orders",
    on: tuple[str, str] = ("c_custkey", "o_custkey"),
    key: str = "o_orderkey",
    label: str = "o_orderstatus",
    positive: object = "P",
    exclude: Sequence[str] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Builds four class-balanced training samples from two tables, by default
    of pending orders with their customers, and counts their rows, classes and
    rows without a partner. The samples and the completeness profile of the
    joined table are landed in ``out_dir``."""
    tables = (load_table(spark, folder, name) for name in (left, right))
    out_dir = out_dir or output_dir(spark, "two_table_training_set")
    return pipelines.build_joined_training_set(*tables, on, key, label, out_dir, positive, exclude=exclude)


_DRAWN = "('0x' || substr(md5('sample' || g || ':' || o_orderkey::varchar), 1, 8))::bigint::double / 4294967296"
TWO_TABLE_TRAINING_SET_SQL = f"""
WITH j AS (
  SELECT o_orderkey, c_custkey, CASE WHEN o_orderstatus = 'P' THEN 1 ELSE 0 END AS y
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey
), n AS (
  SELECT count(*)::DOUBLE AS n, sum(y)::DOUBLE AS np FROM j
)
SELECT g::INTEGER AS g_id, count(*)::BIGINT AS n_rows, sum(y)::BIGINT AS n_positive, sum(1 - y)::BIGINT AS n_negative,
       count(*) FILTER (WHERE c_custkey IS NULL)::BIGINT AS n_unmatched
FROM j, n, range(4) s(g) WHERE {_DRAWN} < CASE y WHEN 0 THEN np / n ELSE (n - np) / n END GROUP BY 1
"""
