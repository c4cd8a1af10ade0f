from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rareline.llm.lines import common_line_removal, drop_common_lines
from tests.llm import made

SPACE = b" \t\n\r\x0b\x0c"


def _expected(rows, limit):
    split = [(i, (t or "").encode().split(b"\n")) for i, t in rows]
    key = lambda line: line.strip(SPACE).lower()
    counts = Counter(k for _, lines in split for k in {key(x) for x in lines})
    out = []
    for i, lines in split:
        left = [x for x in lines if not key(x) or counts[key(x)] < limit]
        out.append((i, len(lines), len(lines) - len(left), hashlib.sha256(b"\n".join(left)).hexdigest()))
    return Counter(out)


def _found(df):
    return Counter(tuple(r) for r in df.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect())


@pytest.mark.parametrize("batches", [1, 7])
def test_made_rows_lose_common_lines_in_any_number_of_batches(spark, batches):
    rows = made.documents()
    docs = spark.createDataFrame(rows, made.SCHEMA).withColumn("n_lines", F.lit("clash"))
    got = drop_common_lines(docs, min_documents=4, batches=batches)
    assert set(docs.columns) | {"n_dropped"} == set(got.columns)
    expected = _expected([(r[0], r[1]) for r in rows], 4)
    assert _found(got) == expected
    assert sum(dropped for _, _, dropped, _ in expected) > 10


def test_an_empty_table_gives_no_rows(spark):
    assert drop_common_lines(spark.createDataFrame([], made.SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table_agrees_with_counting_every_line(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(tuple(r) for r in common_line_removal(spark, folder).collect()) == _expected(rows, 10)
