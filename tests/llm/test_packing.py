from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from rareline.llm.packing import BytePairTokenizer, first_fit, pack, pack_documents, packed_sequences, tokenizer_path
from tests.llm import made


def _ids(texts):
    encoder = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return [encoder.encode(t or "", add_special_tokens=False).ids for t in texts]


def _bytes(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_ids_equal_those_of_the_full_tokenizer_file():
    texts = ["", " ", "a", " a  b\n c", "it's  \n\n x\t y ", "é ß  q  z", "a <|endoftext|> b", "x" * 5000, "1 2  3 !? a,b", "\x1c a \x85 b"]
    texts += [r[1] for r in made.documents() if r[1]]
    ranked = BytePairTokenizer(tokenizer_path())
    assert [ranked.encode(t) for t in texts] == [_bytes(i) for i in _ids(texts)]


@pytest.mark.parametrize(
    "text",
    [" " * 2_000_000, "a" + " " * 1_000_000 + "b", "\n" * 900_000 + " c", "a \x1c" + "\t" * 70_000, " " * 70_000 + "<|endoftext|>" + "\x85" * 70_000 + "1"],
    ids=["spaces", "between", "lines", "tabs", "special"],
)
def test_very_long_white_space_has_the_same_ids(text):
    assert BytePairTokenizer(tokenizer_path()).encode(text) == _bytes(_ids([text])[0])


def test_first_fit_takes_the_first_bin_with_room():
    assert first_fit([6, 5, 5, 4, 3], 10) == [0, 1, 1, 0, 2]


@pytest.mark.parametrize("seed", range(8))
def test_packs_hold_every_id_once_without_padding(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 5, 63, 64, 65, 200]) for _ in range(rng.randint(0, 60))]
    found = defaultdict(list)
    for pieces in pack(sizes, 64):
        size = sum(p[2] for p in pieces)
        assert 0 < size <= 64 and size & (size - 1) == 0
        for i, start, part in pieces:
            found[i] += range(start, start + part)
    assert {i: sorted(x) for i, x in found.items()} == {i: list(range(s)) for i, s in enumerate(sizes)}


def test_made_rows_round_trip(spark):
    rows = [r for r in made.documents() if r[0] is not None]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    got = pack_documents(spark.createDataFrame(rows, made.SCHEMA), tokenizer_path(), length=256).collect()
    whole = defaultdict(bytes)
    for r in sorted(got, key=lambda r: r.start):
        assert r.start * 4 == len(whole[r.doc_id]) and r.length * 4 == len(r.ids)
        whole[r.doc_id] += r.ids
    assert whole == {r[0]: _bytes([*ids, 1]) for r, ids in zip(rows, _ids([r[1] for r in rows]), strict=True)}


def test_an_empty_table_gives_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], made.SCHEMA), tokenizer_path()).count() == 0


def test_whole_table_fills_its_sequences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = dict(zip(docs, _ids(docs.values()), strict=True))
    sequences = defaultdict(list)
    for r in packed_sequences(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) + 1
        assert r.ids_crc32 == zlib.crc32(_bytes([*ids[r.doc_id], 1][r.start : r.start + r.length]))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(n for s in sequences.values() for _, n in s) == sum(len(x) + 1 for x in ids.values())
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
