from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rareline.llm import duplicates
from rareline.llm.duplicates import near_duplicate_groups, near_duplicates
from rareline.operators.graph import components
from tests.llm import made


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, own in enumerate(sets):
        for s in own:
            holders[s].append(i)
    shared = Counter()
    for found in holders.values():
        for k, j in enumerate(found):
            for i in found[:k]:
                shared[i, j] += 1
    for (i, j), both in shared.items():
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            root[find(j)] = find(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        ids = [x for x in (doc, least.get(find(i))) if x is not None]
        least[find(i)] = min(ids, default=None)
    return Counter((doc, len(sets[i]), least[find(i)], doc == least[find(i)]) for i, (doc, _) in enumerate(rows))


def _near_copies(count, changes, seed=5):
    """Made-up texts that each change a few words of one long text."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    rows = []
    for i in range(count):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        rows.append((i + 5000, " ".join(words), None, None, None))
    return rows


def test_made_rows_group_as_all_pairs_do(spark):
    rows = made.documents() + _near_copies(70, 9) + _near_copies(30, 25, seed=6)
    got = near_duplicates(spark.createDataFrame(rows, made.SCHEMA), percent=85)
    assert set(got.columns) == {"doc_id", "text", "lang", "source", "n_chars", "n_shingles", "component_id", "kept"}
    found = Counter(tuple(r) for r in got.select("doc_id", "n_shingles", "component_id", "kept").collect())
    assert found == _expected([(r[0], r[1]) for r in rows], 85)


@pytest.mark.parametrize("block", [7, 10_000])
def test_groups_are_compared_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(duplicates, "_BLOCK", block)
    rows = _near_copies(60, 25, seed=6) + [(9000 + r[0], *r[1:]) for r in _near_copies(30, 12, seed=7)]
    got = near_duplicates(spark.createDataFrame(rows, made.SCHEMA), percent=85)
    found = Counter(tuple(r) for r in got.select("doc_id", "n_shingles", "component_id", "kept").collect())
    assert found == _expected([(r[0], r[1]) for r in rows], 85)


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], made.SCHEMA)).count() == 0


def test_components_of_a_chain_a_star_and_a_pair(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (201, 200), (300, 300)], "a int, b int")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table_agrees_with_all_pairs(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(tuple(r) for r in near_duplicate_groups(spark, folder).collect()) == _expected(rows, 85)
