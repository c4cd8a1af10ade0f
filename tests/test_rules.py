"""Rules in which events concentrate, against a direct count of all combinations."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from rareline.operators.rules import concentrated_rules
from rareline.plans import claims as C


def _expected(rows, columns, most, share, lift):
    """``rows`` are (values, event)."""
    covered, events = Counter(), Counter()
    for values, event in rows:
        conditions = [f"{c}={'NONE' if v is None else v}" for c, v in zip(columns, values)]
        for n in range(1, most + 1):
            for rule in combinations(conditions, n):
                covered[rule] += 1
                events[rule] += event
    rate = {r: Fraction(events[r], n) for r, n in covered.items()}
    overall = Fraction(sum(e for _, e in rows), max(1, len(rows)))
    return {
        " & ".join(r): (len(r), n, events[r], pytest.approx(float(rate[r])), pytest.approx(float(rate[r] / overall)))
        for r, n in covered.items()
        if overall and n >= share * len(rows) and rate[r] >= lift * overall
        and all(rate[r] > rate[p] for k in range(1, len(r)) for p in combinations(r, k))
    }


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_claims_rules_equal_a_count_of_all_combinations(spark, request, which):
    folder = request.getfixturevalue(which)
    table = spark.read.parquet(f"{folder}/insurance_claims.parquet").where("fraud_reported in ('Y', 'N')")
    claims = table.select("policy_number", "fraud_reported", *C.CATEGORY_COLUMNS).distinct().collect()
    rows = [(tuple(r)[2:], int(r.fraud_reported == "Y")) for r in claims]
    got = {r.rule: tuple(r)[1:] for r in C.claims_fraud_rules(spark, folder).collect()}
    expected = _expected(rows, C.CATEGORY_COLUMNS, 3, Fraction(1, 100), 2)
    assert got == expected and got


def test_parameters_and_odd_rows(spark):
    # Made-up rows.
    rows = [("ab"[i % 2], "xyz"[i % 3], None if i % 5 else "q", i % 6 == 1 or i % 15 == 0) for i in range(120)]
    table = spark.createDataFrame(rows, "a string, b string, c string, hit boolean")
    for most, share, lift in ((1, 0.3, 1), (2, 0.05, 1.5), (3, 0.01, 1)):
        got = {r.rule: tuple(r)[1:] for r in concentrated_rules(table, ["a", "b", "c"], "hit", most, share, lift).collect()}
        assert got == _expected([(r[:3], r[3]) for r in rows], ["a", "b", "c"], most, Fraction(str(share)), Fraction(str(lift)))
    assert concentrated_rules(table.where("not hit"), ["a", "b"], "hit").collect() == []
    assert concentrated_rules(table.where("false"), ["a", "b"], "hit").collect() == []
