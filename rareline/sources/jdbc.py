"""JDBC sources read in parallel key-range slices.

Credentials never appear in code: they come from the session configuration
(``spark.rareline.jdbc.<name>.user`` / ``.password`` / ``.url``), which a
deployment sets from its secret store, or from arguments the caller reads
from its own configuration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CONF_PREFIX = "spark.rareline.jdbc"


def connection_from_conf(spark: SparkSession, name: str) -> tuple[str, dict[str, str]]:
    """(url, properties) for connection ``name`` from the session settings
    ``spark.rareline.jdbc.<name>.url|user|password|driver``."""
    def get(key: str) -> str | None:
        return spark.conf.get(f"{CONF_PREFIX}.{name}.{key}", None)

    url = get("url")
    if not url:
        raise ValueError(f"{CONF_PREFIX}.{name}.url is not set")
    props = {k: v for k in ("user", "password", "driver") if (v := get(k))}
    return url, props


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    """(min, max) of an integer key, computed by the database (a pushed-down
    aggregate query; one row comes back)."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties)).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    key: str | None = None,
    num_slices: int = 64,
    fetch_size: int = 10000,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Reads a whole table. With an integer ``key`` the read is split into
    ``num_slices`` key ranges, each read by its own task (rows outside the
    bounds fall into the first or last slice, so none is lost). Types follow
    the database's declared types."""
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    lo_hi = bounds or key_bounds(spark, url, table, key, props)
    if lo_hi is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = lo_hi
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=max(1, num_slices), properties=props
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str],
    key: str | None = None,
    num_slices: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Reads the result of ``query`` run by the database (the query is pushed
    down whole); with ``key`` and ``bounds`` it is read in key-range slices."""
    table = f"({query}) q"
    if key is not None and bounds is not None:
        return read_jdbc(spark, url, table, properties, key, num_slices, bounds=bounds)
    return spark.read.jdbc(url, table, properties=dict(properties))


def read_jdbc_options(spark: SparkSession, **options: str) -> DataFrame:
    """Reads through the JDBC reader's options, e.g. ``url``, ``dbtable``
    (schema-qualified) or ``query`` (pushed down whole), ``user``,
    ``password``, ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` and ``fetchsize``."""
    reader = spark.read.format("jdbc")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
