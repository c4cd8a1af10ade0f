"""Packing of tokenised documents into sequences of a fixed length.

Documents are dealt into random groups that are packed independently. In a
group, whole stretches of a sequence's length are laid out directly and the
remainders go first-fit decreasing into open sequences; a tournament tree over
their free room finds the first that fits. The emptiest sequences are then cut
up to fill the gaps of the others, so at most one per group stays short.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm.shards import dealt
from rareline.sources.tables import load_table

_ID_BYTES = 4
#: How the vocabulary's pre-tokenizer splits text.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
#: Runs of white space that the pattern's engine has no stack for.
_LONG_SPACE = 1 << 16
_SPACES = r"[^\S\x1c-\x1f]"
_LONG_SPACES = re.compile(f"(?<!{_SPACES}){_SPACES}{{{_LONG_SPACE},}}")


class BytePairTokenizer:
    """Encodes text with a byte-level BPE vocabulary given as ranks."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {_SPECIAL: len(ranks)}
        self.encoder = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str, special: bool = False) -> list[int]:
        """The text's token ids; with ``special``, the end marker's name stands
        for its id.

        A very long run of white space is a token group of its own, but for a
        last character that text follows, and is encoded apart."""
        out: list[int] = []
        at = 0
        for run in _LONG_SPACES.finditer(text) if len(text) > _LONG_SPACE else ():
            end = run.end() - (run.end() < len(text))
            out += self._ids(text[at : run.start()], special)
            out += self.unsplit.encode_ordinary(text[run.start() : end])
            at = end
        return out + self._ids(text[at:], special)

    def _ids(self, text: str, special: bool) -> list[int]:
        if special and _SPECIAL in text:
            return self.encoder.encode(text, allowed_special="all")
        return self.encoder.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        return np.array(self.ids(text, special=True), dtype="<u4").tobytes()


_TOKENIZERS: dict[str, BytePairTokenizer] = {}


def tokenizer(path: str) -> BytePairTokenizer:
    """The worker's tokenizer for a vocabulary file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = BytePairTokenizer(path)
    return _TOKENIZERS[path]


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The bin of each item, items taken in the given order: each goes to the
    first bin with enough room. Inner nodes of the tournament tree hold the
    largest room below them."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    chosen = []
    for size in sizes:
        at = 1
        while at < leaves:
            at *= 2
            if tree[at] < size:
                at += 1
        chosen.append(at - leaves)
        tree[at] -= size
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
    return chosen


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start, size) that hold every item exactly once.

    All sequences are full, but for some whose sizes are powers of two."""
    full = [[(i, at, length)] for i, size in enumerate(sizes) for at in range(0, size - length + 1, length)]
    rest = sorted(((size % length, i) for i, size in enumerate(sizes) if size % length), key=lambda x: (-x[0], x[1]))
    bins: list[list[tuple[int, int, int]]] = []
    for (size, i), chosen in zip(rest, first_fit([size for size, _ in rest], length), strict=True):
        if chosen == len(bins):
            bins.append([])
        bins[chosen].append((i, sizes[i] - size, size))
    room = [length - sum(size for _, _, size in pieces) for pieces in bins]
    low, high = 0, len(bins) - 1
    while low < high:
        if not room[low]:
            low += 1
            continue
        i, start, size = bins[high].pop()
        moved = min(size, room[low])
        bins[low].append((i, start + size - moved, moved))
        room[low] -= moved
        if moved < size:
            bins[high].append((i, start, size - moved))
        if not bins[high]:
            high -= 1
    return full + bins[:high] + (_powers(bins[high]) if bins else [])


def _powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cuts one sequence into sequences whose sizes are powers of two."""
    left, out = sum(size for _, _, size in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            i, start, size = pieces.pop()
            taken = min(size, room)
            out[-1].append((i, start, taken))
            room -= taken
            if taken < size:
                pieces.append((i, start + taken, size - taken))
    return out


_PIECES = (
    "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def _pack_group(path: str, end_id: int, length: int, docs: pa.Table) -> pa.Table:
    docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
    encode = tokenizer(path).encode
    ids = [encode(t or "") + end_id.to_bytes(_ID_BYTES, "little") for t in docs["text"].to_pylist()]
    names, group = docs["id"].to_pylist(), docs["shard"][0].as_py()
    rows = []
    for number, pieces in enumerate(pack([len(x) // _ID_BYTES for x in ids], length)):
        offset = 0
        for i, start, size in pieces:
            part = ids[i][start * _ID_BYTES : (start + size) * _ID_BYTES]
            rows.append((names[i], start, size, part, len(ids[i]) // _ID_BYTES, (group << 32) + number, offset))
            offset += size
    columns = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenises all documents and packs them into sequences of ``length`` ids.

    Every document is followed by ``end_id``; a null or empty text is that id
    alone. ``tokenizer_file`` lists a byte-level BPE vocabulary as ranks.
    Returns one row per piece of a document: its id, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Each id lies in exactly one piece. Sequences are full or as long as a power
    of two. Each row is a document of its own; other columns are not read.
    """
    docs, _ = dealt(docs, id_column, text_column)
    packed = docs.groupBy("shard").applyInArrow(
        lambda group: _pack_group(tokenizer_file, end_id, length, group), _PIECES
    )
    return packed.withColumnRenamed("id", id_column)


def tokenizer_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece
    lies, and a checksum of its ids."""
    packed = pack_documents(load_table(spark, folder, "documents"), tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
