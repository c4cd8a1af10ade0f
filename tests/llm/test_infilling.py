from __future__ import annotations

import hashlib
import re

import pytest

from rareline.llm.infilling import PieceTable, fill_in_middle, fill_in_middle_texts, restore_documents
from tests.llm import made

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id, text):
    """The same result by plain string work."""
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return (doc_id, n, "plain", None, None, text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _sorted(rows):
    return sorted(rows, key=repr)


def test_made_rows_equal_plain_string_work_and_come_back(spark):
    rows = made.documents(count=200)
    rows += [(2000 + i, t, "en", "s0", 0) for i, t in enumerate([" ", " a", "a ", "\x0b\x1cé\x85 b\n", "a <S> b", "<P", "S> <<S>", "x<"] * 12)]
    rows += [(3000, "wörd " * 600_000, "en", "s0", 0), (3001, " " * 2_000_000 + "a", "en", "s0", 0)]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], made.SCHEMA + ", output string")
    got = restore_documents(fill_in_middle(docs)).collect()
    expected = [_expected(r[0], r[1]) for r in rows]
    assert _sorted([tuple(r)[:6] for r in got]) == _sorted(expected)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert _sorted([(r.doc_id, r.restored) for r in got]) == _sorted([(r[0], r[1] or "") for r in rows])
    assert all(r.output_sha256 == _sha(r.output) and r.restored_sha256 == _sha(r.restored) for r in got)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_whole_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = [(*e[:5], _sha(e[5]), _sha(r.text or "")) for r in rows for e in [_expected(r.doc_id, r.text)]]
    assert _sorted(map(tuple, fill_in_middle_texts(spark, folder).collect())) == _sorted(expected)


def test_empty_table(spark):
    assert restore_documents(fill_in_middle(spark.createDataFrame([], made.SCHEMA))).collect() == []


def test_cuts_split_pieces_without_copying():
    table = PieceTable.of(b"abcdef").cut(4).cut(0).cut(6)
    assert [bytes(c) for c in table.chunks()] == [b"", b"abcd", b"ef", b""]
    assert len({id(p.buffer) for p in table.pieces}) == 1
    with pytest.raises(ValueError):
        table.cut(7)
