from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rareline.llm import shards, spans
from rareline.llm.spans import drop_repeated_bytes, repeated_span_removal, repeated_starts
from tests.llm import made


def _expected(rows, width):
    texts = [(t or "").encode() for _, t in rows]
    starts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for (doc, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - width + 1):
            if starts[text[i : i + width]] > 1:
                gone[i : i + width] = True
        left = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((doc, len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("width", [40, 401])
def test_made_rows_lose_exactly_the_repeated_bytes(spark, width):
    rows = made.documents(count=40)
    got = drop_repeated_bytes(spark.createDataFrame(rows, made.SCHEMA), width).collect()
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.content).hexdigest()) for r in got)
    assert found == _expected([(r[0], r[1]) for r in rows], width)
    assert sum(r.n_removed for r in got) > 1000


def _quoting(count):
    """Made-up texts that quote one passage; every fifth goes on with the same words."""
    rng = np.random.default_rng(5)
    prose = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    quote, after = prose(28), prose(25)
    return [(i, prose(60) + quote + (after if i % 5 == 0 else "") + prose(60)) for i in range(count)]


def test_a_passage_that_many_documents_quote(spark):
    rows = _quoting(300)
    got = drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.content).hexdigest()) for r in got)
    assert found == _expected(rows, 40)
    assert sum(r.n_removed > 0 for r in got) >= 60


def test_surroundings_of_a_common_passage_are_spread_over_tasks():
    rows, shards = _quoting(1200), 4
    docs = [pa.table({"shard": [s] * 300, "id": [r[0] for r in rows[s::4]], "text": [r[1] for r in rows[s::4]]}) for s in range(shards)]
    by_dest = lambda table: [table.filter(pc.equal(table["dest"], d)) for d in table["dest"].unique()]
    counts = pa.concat_tables(spans._count(40, shards, own) for own in docs)
    verdicts = pa.concat_tables(spans._judge(sent) for sent in by_dest(counts))
    told = [verdicts.filter(pc.equal(verdicts["dest"], s)) for s in range(shards)]
    sent = pa.concat_tables(spans._strings(40, shards, own, answer) for own, answer in zip(docs, told, strict=True))
    sizes = [part.nbytes for part in by_dest(sent)]
    assert max(sizes) < 0.2 * sum(sizes)
    assert max(part.nbytes for part in by_dest(counts)) < 0.5 * counts.nbytes


def test_an_empty_table_gives_no_rows(spark):
    assert drop_repeated_bytes(spark.createDataFrame([], made.SCHEMA)).count() == 0


def test_common_prefixes_of_random_columns():
    rng = np.random.default_rng(3)
    strings = rng.integers(1, 3, (30, 40))
    strings[rng.random((30, 40)) < 0.03] = 0
    marked = repeated_starts(strings.T.astype(np.uint16), 5).T
    for i, own in enumerate(strings):
        for at in range(36):
            part = own[at : at + 5]
            same = part.all() and any((part == other[at : at + 5]).all() for j, other in enumerate(strings) if j != i)
            assert marked[i, at] == same


@pytest.mark.parametrize("name,shard_bytes", [("sf0.001", 4_000_000), ("sf0.001", 50_000), ("odd", 4_000_000), ("odd", 30_000)])
def test_whole_table_agrees_with_a_search_over_all_windows(spark, data_root, monkeypatch, name, shard_bytes):
    # Small shards, several to a partition, must tell each other what recurs.
    monkeypatch.setattr(shards, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(shards, "MOST_PARTITIONS", 5)
    folder = f"{data_root}/{name}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = Counter(tuple(r) for r in repeated_span_removal(spark, folder).collect())
    assert got == _expected(rows, 400)
