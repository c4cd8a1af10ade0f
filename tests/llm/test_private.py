"""All addresses and numbers in these tests are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from rareline.llm.private import KINDS, chances, find_private, private_spans, spans_of
from tests.llm import made

# The exact forms as plain patterns; matches that fail their check are dropped.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d if d < 10 else d - 9
    return total % 10 == 0


def _right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def _exact(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if _right(k, m[0])]


def _written(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def test_exact_forms_equal_their_patterns():
    rng = random.Random(3)
    odd = ["a@b@c.de", "a@b.c@d.e.f", "@x.y", "a.@-.-", "x@y..z", "1.2.3.4.5.6.7.8", "256.1.1.1 01.002.0003.4", "4111 1111 1111 1111 2"]
    odd += ["4111-1111-1111-1111", "+1 (301) 555-0346", "+12", "++49 30 1234567 890 12345", "é+49(0)30.1234567)", "4111  1111 1111 1111"]
    odd += ["".join(rng.choice("ab1234..@@+- ()é") for _ in range(rng.randint(1, 60))) for _ in range(4000)]
    odd += ["".join(rng.choice("0123456789 -") for _ in range(rng.randint(16, 24))) for _ in range(4000)]
    for text in odd:
        assert [(s.kind, s.start, s.end) for s in spans_of(text) if s.exact] == _exact(text), text


@pytest.mark.parametrize("text", ["x", "1", "1.", "@", "a@", "+1 ", "1 ", "a.", "( at )", "ab:", "12 ", "x@y-"])
def test_long_runs_take_linear_time(text):
    began = time.monotonic()
    spans_of(text * (1_000_000 // len(text)))
    assert time.monotonic() - began < 10


def _people(count, seed=1):
    """Texts with contacts in exact and in other forms, and numbers of other kinds."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        name, site = f"ann{i}", rng.choice(["site", "post", "web"])
        number = f"{rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        other = f"{rng.randint(10, 99)} {rng.randint(10, 99)} {rng.randint(10, 99)} {rng.randint(10, 99)} {rng.randint(10, 99)}"
        exact = f"Write to email {name}@{site}.org or call phone +1 ({number}."
        spelled = f"Write to email {name} [at] {site} [dot] org or call phone ({number}."
        rows.append((i, f"Nothing here, order no {other} was sent." if i % 3 == 0 else exact if i % 3 == 1 else spelled))
    return rows


def test_other_forms_are_found_and_other_numbers_left(spark):
    rows = _people(600)
    got = {r.doc_id: r for r in find_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        base, spans = ([tuple(s) for s in c] for c in (got[i].base, got[i].spans))
        assert base == _exact(text) and set(base) <= set(spans)
        assert [k for k, *_ in spans] == ([] if i % 3 == 0 else ["email", "phone"]), text


def test_labelers_that_agree_are_trusted():
    chance = chances({("phone", "++++"): 500, ("phone", "+++0"): 300, ("phone", "--00"): 400, ("phone", "--+0"): 20})
    assert chance["phone", "+++0"] > 0.95 and chance["phone", "--00"] < 0.05


def test_made_rows(spark):
    rows = [(*r[:2], "x", "y") for r in made.documents()] + [(5000, "é mail a@b.cd, 10.0.0.1", "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, base string")
    got = sorted((repr(r.doc_id), [tuple(s) for s in r.base]) for r in find_private(docs).collect())
    assert got == sorted((repr(r[0]), _exact(r[1])) for r in rows)
    assert find_private(docs.where("false")).collect() == []


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_whole_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for r in texts:
        spans = _exact(r.text)
        digest = hashlib.sha256(_written(spans).encode()).hexdigest()
        expected.append((r.doc_id, *(sum(k == s[0] for s in spans) for k in KINDS), digest))
    got = private_spans(spark, folder).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(map(repr, expected))
    for r in got:
        assert all(r.spans.count(f"{k}:") >= r[f"n_{k}"] for k in KINDS)
