from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from rareline.llm import shards
from rareline.llm.passages import drop_repeated_passages, repeated_passage_removal
from tests.llm import made

WIDTH = 13


def _expected(rows, width=WIDTH):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for at in range(len(words) - width + 1 if i is not None else 0):
            key = tuple(words[at : at + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - width + 1 if i is not None else 0):
            if first[tuple(words[at : at + width])] < i:
                gone.update(range(at, at + width))
        left = b" ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(left).hexdigest()))
    return Counter(out)


def test_made_rows_lose_exactly_the_repeated_words(spark):
    rows = made.documents()
    docs = spark.createDataFrame(rows, made.SCHEMA)
    got = drop_repeated_passages(docs).collect()
    found = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in got)
    assert found == _expected([(r[0], r[1]) for r in rows])
    assert sum(r.n_removed for r in got) > 500


def test_passages_of_few_words_repeated_over_and_over(spark):
    # Made up for the test: long stretches of one or two words, and windows that differ in their last word.
    run = "a b " * 900
    rows = [(1, run), (2, "x " + run + "y"), (3, "a " * 4000), (4, "b " + "a " * 12 + "c"), (5, "a " * 12 + "b " * 12)]
    rows += [(6, " ".join(f"w{i}" for i in range(300))), (7, " ".join(f"w{i}" for i in range(57, 70))), (8, " ".join(f"w{i}" for i in range(57, 69)))]
    for width in (13, 6, 1):
        got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
        found = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in got)
        assert found == _expected(rows, width)


def test_an_empty_table_gives_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], made.SCHEMA)).count() == 0


@pytest.mark.parametrize("name,shard_bytes", [("sf0.01", 4_000_000), ("sf0.01", 50_000), ("odd", 4_000_000), ("odd", 30_000)])
def test_whole_table_agrees_with_a_search_over_all_windows(spark, data_root, monkeypatch, name, shard_bytes):
    # Small shards, several to a partition, must tell each other what recurs.
    monkeypatch.setattr(shards, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(shards, "MOST_PARTITIONS", 5)
    folder = f"{data_root}/{name}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = Counter(tuple(r) for r in repeated_passage_removal(spark, folder).collect())
    assert got == _expected(rows)
