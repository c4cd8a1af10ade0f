from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rareline.llm.alignment import align_tokens, packed, token_alignment, unpacked
from rareline.llm.packing import tokenizer_path
from tests.llm import made

FILES = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def _byte_characters():
    """The characters by which a byte-level vocabulary writes the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _expected(rows):
    """Aligns the full tokenizer files' tokens byte by byte, in plain Python."""
    left = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    characters = _byte_characters()
    found = []
    for _, text in rows:
        a, b = [], []
        if text:
            e = left.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(characters[c] for c in t)) for i, t in zip(e.ids, e.tokens)]
            for i in right.encode(text):
                p = right.id_to_piece(i)
                b.append((i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        groups, links, i, j, size_a, size_b = [], [], 0, 0, 0, 0
        left_ids, right_ids = [], []
        while i < len(a) or j < len(b):
            if size_a <= size_b and i < len(a):
                left_ids.append(a[i][0])
                size_a += len(a[i][1])
                i += 1
            else:
                right_ids.append(b[j][0])
                size_b += len(b[j][1])
                j += 1
            if size_a == size_b:
                links.append((left_ids[-1], right_ids[-1]))
                groups.append(",".join(map(str, left_ids)) + "|" + ",".join(map(str, right_ids)))
                left_ids, right_ids = [], []
        found.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in found for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (
            i, n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links), groups, hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for (i, _), (n_a, n_b, groups, links) in zip(rows, found)
    ]


@pytest.mark.parametrize("fan_in", [256, 2])
def test_made_rows_equal_plain_counting(spark, fan_in):
    rows = [(r[0], r[1]) for r in made.documents(count=40)]
    rows += [(2000 + i, t) for i, t in enumerate(["<s> <|endoftext|>", "a▁b", "<0x41>\U0001f600", "  x\n\n\ty ", "▁", "é ﬁ"])]
    rows += [(3000, "long text " * 120_000), (3001, " " * 300_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(9)
    got = align_tokens(docs, *FILES, fan_in=fan_in).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _expected(rows)))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_whole_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = token_alignment(spark, folder).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*e[:7], e[8])) for e in _expected(rows))


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], made.SCHEMA), *FILES).collect() == []
    only_empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, align_tokens(only_empty, *FILES).collect())) == [(i, 0, 0, 0, 0, 0, 0, "", "") for i in (1, 2)]


def test_runs_come_back():
    columns = [np.array(c, dtype=np.uint64) for c in ([3, 3, 9 << 40], [7, 1, 0], [1, 2, 3])]
    assert [c.tolist() for c in unpacked(packed(*columns), 3)] == [c.tolist() for c in columns]
