"""Small operators on rows built here, odd rows included."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rareline.operators import prepare, ranking, reports, sampling
from rareline.plans import pension as PN
from rareline.sources import files, sql


def test_csv_round_trip(spark, scratch_dir):
    import datetime as dt

    df = spark.createDataFrame(
        [("00074490", 1, 2.5, dt.date(2024, 2, 29), dt.datetime(2024, 3, 1, 12, 30, 5)), (None, None, None, None, None)],
        "key string, n int, x double, d date, t timestamp_ntz",
    )
    path = os.path.join(scratch_dir, "out")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "key string, n int, x double, d date, t timestamp_ntz")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    # Inference reads the zero-padded key as a number; a declared schema keeps it text.
    inferred = files.read_csv(spark, path)
    assert inferred.schema["key"].dataType.simpleString() != "string"
    with pytest.raises(Exception):
        files.write_csv(df, path)


def test_stack_tagged_and_preview(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    stacked = prepare.stack_tagged([a, b])
    assert sorted((r["x"], r["g_id"]) for r in stacked.collect()) == [(1, 0), (2, 0), (3, 1)]
    assert [r["x"] for r in prepare.preview(stacked, 2, ["x"]).collect()] == [1, 2]


def test_cast_columns_safe(spark):
    df = spark.createDataFrame([("1",), ("Y",), (None,)], "v string")
    assert [r["v"] for r in prepare.cast_columns(df, {"v": "int"}, safe=True).collect()] == [1, None, None]


def test_union_by_sign_small_case(spark):
    df = spark.createDataFrame([("a", 0.2), ("b", -0.5), ("c", 0.0), ("d", 0.7), ("e", -0.1)], "feature string, coefficient double")
    out = reports.signed_coefficients(df).collect()
    assert [r["coefficient"] for r in out] == [0.7, 0.2, -0.5, -0.1]
    assert [r["sign"] for r in out] == ["+", "+", "-", "-"]


def test_top_fraction_small_case(spark):
    four = spark.createDataFrame([(i,) for i in range(4)], "v int")
    eleven = spark.createDataFrame([(i,) for i in range(11)], "v int")
    assert ranking.top_fraction(four, [F.col("v").desc()]).count() == 0
    assert [r["v"] for r in ranking.top_fraction(eleven, [F.col("v").desc()]).collect()] == [10, 9]


def test_balanced_fractions_small_case(spark):
    df = spark.createDataFrame([(i, 1 if i < 6 else 0) for i in range(205)], "k long, y int")
    n, n_pos, n_neg = sampling.class_fractions(df, "y")
    assert (n, n_pos, n_neg) == (205, 6, 199)
    stacked = sampling.balanced_samples(df, "y", "k", k=3)
    assert {r["g_id"] for r in stacked.collect()} <= {0, 1, 2}


def test_split_is_disjoint_and_complete(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    split = sampling.keyed_split(df, "k", 0.7)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == 2000 and set(counts) == {"train", "test"}
    assert split.select("k").distinct().count() == 2000


def test_join_by_voice_relation_keeps_both_names(spark):
    holders = spark.createDataFrame([("0001", "Ana"), ("0002", "Luis")], "cliente_id string, nombre_titular string")
    calls = spark.createDataFrame([("0001", "x"), ("1", "y"), (None, "z")], "numero_cliente_id string, nota string")
    out = PN.join_by_relation(holders, calls, "voice")
    assert out.columns == ["cliente_id", "nombre_titular", "numero_cliente_id", "nota"]
    got = sorted((r["numero_cliente_id"] or "", r["nombre_titular"] or "") for r in out.collect())
    assert got == [("", ""), ("0001", "Ana"), ("1", "")]
    with pytest.raises(ValueError):
        PN.join_by_relation(holders, calls, "unknown")


def test_sql_over_binds_parameters(spark):
    df = spark.createDataFrame([("0000012345", 1), ("12345", 2)], "cliente_id string, v int")
    out = sql.sql_over(spark, "SELECT v FROM t WHERE cliente_id = :key", {"key": "0000012345"}, t=df)
    assert [r["v"] for r in out.collect()] == [1]
    assert [r["column_name"] for r in sql.describe_schema(df).collect()] == ["cliente_id", "v"]


def test_csv_keeps_quotes_and_line_breaks(spark, scratch_dir):
    # Made-up free text with a separator, a quote and a line break.
    df = spark.createDataFrame([(1, 'dijo "no", luego\nse fue'), (2, "plain")], "id int, note string")
    path = os.path.join(scratch_dir, "notes")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "id int, note string", multi_line=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_mismatch_audit_lists_nulls(spark):
    df = spark.createDataFrame([(1, "a", "a"), (2, "a", "A"), (3, None, "b"), (4, None, None)], "k int, l string, r string")
    out = sorted(r["k"] for r in prepare.mismatch_audit(df, "l", "r", ["k"]).collect())
    assert out == [2, 3, 4]


def test_vectorize_positional_and_numeric(spark):
    from rareline.operators import features

    df = spark.createDataFrame([(1.0, None, 1), (float("nan"), 2.0, 0)], "a double, b double, y int")
    rows = features.vectorize_positional(df).collect()
    assert [r["features"].toArray().tolist() for r in rows] == [[1.0, 0.0], [0.0, 2.0]]
    assert [r["label"] for r in rows] == [1.0, 0.0]
    with pytest.raises(TypeError):
        features.vectorize_positional(spark.createDataFrame([("x", 1)], "a string, y int"))


def test_index_label_by_frequency_and_by_positive(spark):
    from rareline.operators import features

    df = spark.createDataFrame([("Y",), ("N",), ("N",), (None,)], "f string")
    freq = {r["f"]: r["label"] for r in features.index_label(df, "f").collect()}
    assert freq == {"N": 0.0, "Y": 1.0, None: None}
    pos = {r["f"]: r["label"] for r in features.index_label(df, "f", positive="Y").collect()}
    assert pos == {"N": 0.0, "Y": 1.0, None: None}


def test_materialize_cuts_lineage_into_the_checkpoint_folder(spark):
    from rareline.sources.storage import checkpoint_dir, materialize

    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    saved = materialize(df, "squares")
    assert sorted(saved.collect()) == sorted(df.collect())
    root = checkpoint_dir(spark).replace("file:", "")
    files = saved.inputFiles()
    assert files and all(root in f and f.endswith(".parquet") for f in files)
