"""Fill-in-the-middle training texts, rearranged through a piece table.

A document is a list of descriptors: stretches of its text, which is never
changed or copied, and of a second buffer that holds the sentinels. A cut splits
a descriptor, an arrangement puts the descriptors in another order, and the
opposite order restores the document. Text and digests are read off the
descriptors one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rareline.llm import rolling
from rareline.llm.texts import steps
from rareline.sources.tables import load_table

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Order of prefix (0), middle (1) and suffix (2) in a form, each after its sentinel.
FORMS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}


class Piece(NamedTuple):
    """A stretch of one of the buffers."""

    buffer: memoryview
    start: int
    end: int


class PieceTable:
    """A text as pieces of buffers that stay as they are."""

    def __init__(self, pieces: Iterable[Piece]) -> None:
        self.pieces = list(pieces)

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls([Piece(memoryview(text), 0, len(text))])

    def cut(self, at: int) -> PieceTable:
        """Splits the piece that holds offset ``at``; a cut at the end of a piece
        leaves an empty one behind it."""
        out: list[Piece] = []
        for i, piece in enumerate(self.pieces):
            size = piece.end - piece.start
            if at <= size:
                middle = piece.start + at
                halves = [piece._replace(end=middle), piece._replace(start=middle)]
                return PieceTable(out + halves + self.pieces[i + 1 :])
            at -= size
            out.append(piece)
        raise ValueError("cut beyond the end of the text")

    def chunks(self) -> Iterator[memoryview]:
        return (buffer[start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.chunks())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for chunk in self.chunks():
            digest.update(chunk)
        return digest.hexdigest()


def arranged(parts: PieceTable, form: str) -> PieceTable:
    """Puts prefix, middle and suffix into the order of ``form``, with sentinels."""
    out = []
    for sentinel, part in FORMS[form]:
        out += [Piece(memoryview(sentinel), 0, len(sentinel)), parts.pieces[part]]
    return PieceTable(out)


def restored(output: bytes, form: str) -> PieceTable:
    """The document behind an arranged text: its parts, found between the
    sentinels, in their first order."""
    if form not in FORMS:
        return PieceTable.of(output)
    places = []
    for sentinel, _ in FORMS[form]:
        places.append(output.index(sentinel, places[-1][1] if places else 0))
        places[-1] = (places[-1], places[-1] + len(sentinel))
    ends = [start for start, _ in places[1:]] + [len(output)]
    parts = [Piece(memoryview(output), start, end) for (_, start), end in zip(places, ends, strict=True)]
    order = [part for _, part in FORMS[form]]
    return PieceTable(parts[order.index(part)] for part in range(3))


class Plan(NamedTuple):
    """How one document is arranged: its units, form, and where it is cut (in units)."""

    units: int
    form: str
    first: int
    second: int


def plan(identifier: int | None, text: bytes, units: int, seed: int, rate: int, suffix_first: int) -> Plan:
    """Draws form and cuts from a hash of the id, so that every run agrees."""
    name = "" if identifier is None else str(identifier)
    drawn = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= rate or any(s in text for s in SENTINELS):
        return Plan(units, "plain", 0, 0)
    cuts = sorted((h1 % (units + 1), h2 % (units + 1)))
    return Plan(units, "spm" if h4 % 100 < suffix_first else "psm", *cuts)


def _characters(chunk: memoryview) -> int:
    """Code points of a stretch of UTF-8: its bytes that continue none."""
    return int(np.count_nonzero((np.frombuffer(chunk, dtype=np.uint8) & 0xC0) != 0x80))


def _units(texts: list[bytes]) -> Iterator[tuple[int, Callable[[int], int]]]:
    """For each text its number of units (words with the white space before
    them, and white space left at the end), and the offset at which a number of
    units ends."""
    start, end = rolling.words(b"\n".join(texts))
    at = 0
    for text in texts:
        low, high = np.searchsorted(start, (at, at + len(text)))
        words = int(high - low)
        rest = len(text) > (int(end[high - 1]) - at if words else 0)
        units = words + rest

        def offset(count: int, low: int = low, at: int = at, units: int = units, size: int = len(text)) -> int:
            return 0 if not count else size if count == units else int(end[low + count - 1]) - at

        yield units, offset
        at += len(text) + 1


_ARRANGED = "id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
_NAMES = ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]


def _arrange(seed: int, rate: int, suffix_first: int):
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_pylist()
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for a, b in steps(texts):
                rows = []
                for i, text, (units, offset) in zip(ids[a:b], texts[a:b], _units(texts[a:b]), strict=True):
                    drawn = plan(i, text, units, seed, rate, suffix_first)
                    table, sizes = PieceTable.of(text), (None, None)
                    if drawn.form != "plain":
                        first, second = offset(drawn.first), offset(drawn.second)
                        parts = table.cut(second).cut(first)
                        prefix, middle, _ = parts.chunks()
                        table, sizes = arranged(parts, drawn.form), (_characters(prefix), _characters(middle))
                    rows.append((i, units, drawn.form, *sizes, table.text(), table.sha256()))
                columns = list(zip(*rows, strict=True))
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                arrays[5] = arrays[5].cast(pa.string())
                yield pa.RecordBatch.from_arrays(arrays, _NAMES)

    return arrange


def fill_in_middle(
    docs: DataFrame,
    rate: int = 50,
    suffix_first: int = 80,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cuts ``rate`` percent of the documents into prefix, middle and suffix and
    moves the middle to the end, so that a model learns to fill gaps.

    Returns one row per document: its id, ``n`` (units: words with the white
    space before them, and white space left at the end), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points, null when plain),
    ``output`` and its ``output_sha256``. Form 'psm' is prefix, suffix, middle;
    'spm', taken by ``suffix_first`` percent of them, starts with the suffix;
    'plain' leaves the text alone. Null and empty texts, and texts that hold a
    sentinel, stay plain. Draws depend on ``seed`` and the id alone, so rows that
    repeat an id are cut alike; a missing id draws like an empty one. Other
    columns are not read. Rows are independent of each other: no shuffle.
    """
    rows = docs.selectExpr(f"cast(`{id_column}` as long) as id", f"`{text_column}` as text")
    return rows.mapInArrow(_arrange(seed, rate, suffix_first), _ARRANGED).withColumnRenamed("id", id_column)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outputs = batch["output"].cast(pa.binary()).to_pylist()
        tables = [restored(o, f) for o, f in zip(outputs, batch["form"].to_pylist(), strict=True)]
        texts = pa.array([t.text() for t in tables], pa.binary()).cast(pa.string())
        yield batch.append_column("restored", texts).append_column(
            "restored_sha256", pa.array([t.sha256() for t in tables], pa.string())
        )


def restore_documents(rows: DataFrame) -> DataFrame:
    """Adds to the rows of ``fill_in_middle`` the document rebuilt from ``output``
    and ``form`` alone, as ``restored``, and its ``restored_sha256``. A document
    that was null comes back empty."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(_restore, f"{columns}, restored string, restored_sha256 string")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in their fill-in-the-middle form, as digests, with the
    digest of each document rebuilt from it."""
    arranged_texts = fill_in_middle(load_table(spark, folder, "documents"))
    return restore_documents(arranged_texts).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
