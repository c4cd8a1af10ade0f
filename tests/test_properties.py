"""Property checks on random small inputs: exact AUC equals a brute-force
pairwise count, negating the score gives 1 - AUC, and keyed splits are
disjoint, complete and independent of partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rareline.operators import sampling
from rareline.operators.evaluation import roc_auc

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.one_of(st.none(), st.integers(0, 6).map(float)),
        st.one_of(st.none(), st.integers(0, 1)),
    ),
    min_size=1,
    max_size=40,
)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_auc_equals_pairwise_count(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, s double, y int").repartition(parts)
    got = {r["g"]: r for r in roc_auc(df, "s", "y", by=["g"]).collect()}
    neg = {r["g"]: r["auc"] for r in roc_auc(df, -F.col("s"), "y", by=["g"]).collect()}
    for g in {r[0] for r in rows}:
        pairs = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        expected = brute_auc(pairs)
        if not pairs:
            assert g not in got
            continue
        assert got[g]["n_events"] == len(pairs)
        if expected is None:
            assert got[g]["auc"] is None
        else:
            assert abs(got[g]["auc"] - expected) < 1e-12
            assert abs(neg[g] + expected - 1.0) < 1e-12


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=60), share=st.floats(0.05, 0.95))
def test_keyed_split_is_a_partition(spark, keys, share):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    a = {(r["k"], r["split"]) for r in sampling.keyed_split(df, "k", share).collect()}
    b = {(r["k"], r["split"]) for r in sampling.keyed_split(df.repartition(3), "k", share).collect()}
    assert a == b
    assert {k for k, _ in a} == set(keys)
    assert len(a) == len(set(keys))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(labels=st.lists(st.integers(0, 1), min_size=2, max_size=80), parts=st.integers(1, 5))
def test_keyed_samples_survive_repartitioning(spark, labels, parts):
    df = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "k long, y int")
    a = {(r["k"], r["g_id"]) for r in sampling.balanced_samples(df, "y", "k", k=4).collect()}
    b = {(r["k"], r["g_id"]) for r in sampling.balanced_samples(df.repartition(parts), "y", "k", k=4).collect()}
    assert a == b
