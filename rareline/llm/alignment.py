"""Alignment of the tokens that two tokenizers give for the same texts.

Both token sequences of a document cover the same bytes. Where tokens of both
sides end together, they are linked, and the corpus tells how often each pair
of ids is linked.

The pairs are counted as an external sort would: tasks deal their (pair,
document) records by the right-hand id into buckets and pack each bucket as a
sorted, compressed run. Runs are merged through a heap, a bounded number at a
time and in as many passes as it takes, in the order of the right-hand id, so
that all pairs of an id come together and its highest count is known when the
next id starts. The totals then meet the runs once more and give each document
its share. However common a pair is, no task sees more than a bounded number of
runs, and a merged run is no longer than the list of different pairs.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm.packing import tokenizer, tokenizer_path
from rareline.llm.texts import steps
from rareline.sources.storage import materialize
from rareline.sources.tables import load_table

#: Right-hand ids are dealt into this many buckets.
BUCKETS = 32
#: Runs that one task merges.
FAN_IN = 256
#: Text whose records make up one run per bucket.
RUN_BYTES = 8_000_000
_ID_BITS = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenPair:
    """Two tokenizers of which the right-hand one puts a space before a text."""

    def __init__(self, left_file: str, right_file: str) -> None:
        import sentencepiece

        self.left = tokenizer(left_file)
        self.right = sentencepiece.SentencePieceProcessor(model_file=right_file)
        encoder = self.left.encoder
        self.left_bytes = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
        self.right_bytes = [self._piece(i) for i in range(self.right.get_piece_size())]
        self.left_sizes, self.right_sizes = (
            np.array([len(t) for t in side], dtype=np.int64) for side in (self.left_bytes, self.right_bytes)
        )
        # How a token is written inside its side of a group, and at its end.
        numbers = range(max(len(self.left_bytes), len(self.right_bytes)))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in numbers]
        self.most = len(numbers)

    def _piece(self, i: int) -> bytes:
        piece = self.right.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.right.is_byte(i) else piece.replace(_SPACE, " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none for an empty text, and none unless both
        sides' tokens spell out a space and the text."""
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none
        whole = f" {text}"
        left, right = self.left.ids(whole), self.right.encode(text, num_threads=1)
        spelled = whole.encode()
        if b"".join(map(self.left_bytes.__getitem__, left)) != spelled:
            return none, none
        if b"".join(map(self.right_bytes.__getitem__, right)) != spelled:
            return none, none
        return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)

    def align(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens, on each side, that end where one of the other ends."""
        ends = np.cumsum(self.left_sizes[left]), np.cumsum(self.right_sizes[right])
        return np.intersect1d(*ends, assume_unique=True, return_indices=True)[1:]

    def groups(self, left: np.ndarray, right: np.ndarray, last_left: np.ndarray, last_right: np.ndarray) -> str:
        """The ids group by group: ``a1,a2|b1;a3|b2,b3``."""
        if not len(left):
            return ""
        left_group = np.searchsorted(last_left, np.arange(len(left)))
        right_group = np.searchsorted(last_right, np.arange(len(right)))
        out = np.empty(len(left) + len(right), dtype=np.int64)
        before_left = np.concatenate([[0], last_right + 1])[left_group]
        before_right = (last_left + 1)[right_group]
        marks_left, marks_right = np.zeros_like(left), np.zeros_like(right)
        marks_left[last_left], marks_right[last_right] = 1, 2
        out[np.arange(len(left)) + before_left] = left + marks_left * self.most
        out[np.arange(len(right)) + before_right] = right + marks_right * self.most
        return "".join(map(self.written.__getitem__, out.tolist()))[:-1]


_PAIRS: dict[tuple[str, str], TokenPair] = {}


def token_pair(left_file: str, right_file: str) -> TokenPair:
    """The worker's tokenizers for two vocabulary files."""
    key = (left_file, right_file)
    if key not in _PAIRS:
        _PAIRS[key] = TokenPair(*key)
    return _PAIRS[key]


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed run; differences of sorted
    columns compress well."""
    rows = [np.diff(c.astype(np.uint64), prepend=np.uint64(0)) for c in columns]
    return zstandard.compress(np.stack(rows).view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def unpacked(run: bytes, count: int) -> list[np.ndarray]:
    """The ``count`` columns of a run."""
    data = np.frombuffer(zstandard.decompress(run), dtype=np.uint8).reshape(count, 8, -1).transpose(0, 2, 1)
    return list(np.cumsum(np.ascontiguousarray(data).view(np.uint64)[:, :, 0], axis=1, dtype=np.uint64))


_DOCUMENT = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string"
_RECORDS = f"source long, bucket int, run binary, place int, {_DOCUMENT}"
_DOCUMENT_TYPES = [pa.int64()] * 5 + [pa.string()] * 2


def _encode(left_file: str, right_file: str, with_groups: bool):
    """One row per document, and one per source (some documents of a task) and
    bucket with their (pair, document, links) records as a run."""

    def rows_of(source: int, docs: list[tuple], runs: list[tuple[int, bytes]]) -> pa.RecordBatch:
        n, m = len(docs), len(runs)
        columns = [pa.array([source] * (n + m), pa.int64())]
        columns.append(pa.array([None] * n + [b for b, _ in runs], pa.int32()))
        columns.append(pa.array([None] * n + [r for _, r in runs], pa.binary()))
        columns.append(pa.array([*range(n), *[None] * m], pa.int32()))
        for values, kind in zip(zip(*docs, strict=True), _DOCUMENT_TYPES, strict=True):
            columns.append(pa.array([*values, *[None] * m], kind))
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _RECORDS.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(left_file, right_file)
        source = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch["id"].to_pylist(), batch["text"].to_pylist()
            sizes = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for a, b in steps(sizes, RUN_BYTES):
                docs, records = [], []
                for place, (i, text) in enumerate(zip(ids[a:b], texts[a:b], strict=True)):
                    left, right = pair.encode(text or "")
                    last = pair.align(left, right)
                    groups = pair.groups(left, right, *last)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    docs.append((i, len(left), len(right), len(last[0]), len(last[0]), groups if with_groups else None, digest))
                    links, times = np.unique(right[last[1]] << 32 | left[last[0]], return_counts=True)
                    records.append((links.astype(np.uint64), np.full(len(links), place), times))
                links, places, times = (np.concatenate(c) for c in zip(*records, strict=True))
                bucket = (links >> _ID_BITS) % np.uint64(BUCKETS)
                order = np.lexsort((links, bucket))
                cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
                runs = []
                for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    if low < high:
                        chosen = order[low:high]
                        runs.append((k, packed(links[chosen], places[chosen], times[chosen])))
                yield rows_of(source, docs, runs)
                source += 1

    return encode


def _by_right_id(run: bytes, columns: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The run's pairs and counts, one right-hand id after the other."""
    links, *_, counts = unpacked(run, columns)
    right = links >> _ID_BITS
    cuts = np.flatnonzero(np.diff(right, prepend=_LOW, append=_LOW))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(right[low]), links[low:high], counts[low:high]


def merged(runs: list[bytes], columns: int) -> bytes:
    """Merges sorted runs into one of (pair, highest count of a pair with the
    same right-hand id, count)."""
    out = []
    slices = heapq.merge(*(_by_right_id(run, columns) for run in runs), key=itemgetter(0))
    for _, same in groupby(slices, key=itemgetter(0)):
        _, links, counts = zip(*same, strict=True)
        links, place = np.unique(np.concatenate(links), return_inverse=True)
        total = np.zeros(len(links), dtype=np.uint64)
        np.add.at(total, place, np.concatenate(counts))
        out.append((links, np.full(len(links), total.max()), total))
    return packed(*(np.concatenate(c) for c in zip(*out, strict=True)))


def _merge(columns: int):
    def merge(group: pa.Table) -> pa.Table:
        run = merged(group["run"].to_pylist(), columns)
        return pa.table({"bucket": group["bucket"][:1], "part": group["part"][:1], "run": pa.array([run], pa.binary())})

    return merge


def _shares(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What the corpus-wide counts add to each document of the runs' sources."""
    out = []
    if len(runs):
        known, highest, total = unpacked(totals["run"][0].as_py(), 3)
        for source, run in zip(runs["source"].to_pylist(), runs["run"].to_pylist(), strict=True):
            links, places, times = unpacked(run, 3)
            at = np.searchsorted(known, links)
            docs, place = np.unique(places, return_inverse=True)
            best, count = np.zeros((2, len(docs)), dtype=np.uint64)
            np.add.at(best, place, times * (total[at] == highest[at]))
            np.add.at(count, place, times * total[at])
            out.append((np.full(len(docs), source), docs, best, count))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 4
    names, types = ("source", "place", "n_best", "count_sum"), (np.int64, np.int32, np.int64, np.int64)
    return pa.table({n: pa.array(c.astype(t)) for n, c, t in zip(names, columns, types, strict=True)})


def _counted(runs: DataFrame, sources: int, fan_in: int) -> DataFrame:
    """Counts and highest counts of all pairs, one run per bucket."""
    columns = 3
    parts = max(1, math.ceil(sources / fan_in))
    runs = runs.select("bucket", F.pmod(F.xxhash64("source"), F.lit(parts)).cast("int").alias("part"), "run")
    while True:
        runs = runs.groupBy("bucket", "part").applyInArrow(_merge(columns), "bucket int, part int, run binary")
        runs = materialize(runs, "pair-counts")
        if parts == 1:
            return runs.select("bucket", "run")
        parts = math.ceil(parts / fan_in)
        runs = runs.withColumn("part", F.pmod("part", F.lit(parts)).cast("int"))


def align_tokens(
    docs: DataFrame,
    left_file: str,
    right_file: str,
    with_groups: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Aligns the tokens of every document under two tokenizers.

    ``left_file`` lists a byte-level BPE vocabulary as ranks, ``right_file`` is a
    sentencepiece model; names of special tokens are ordinary text. Returns one
    row per document: its id, the tokens on each side (``n_a``, ``n_b``),
    ``n_groups`` (stretches between places where tokens of both sides end),
    ``n_links`` (pairs of tokens that end together), ``n_best`` (links whose pair
    is, in the whole table, the most frequent one of its right-hand id, ties
    included), ``count_sum`` (sum of the pairs' frequencies over the links),
    ``groups`` (ids by group, ``a1,a2|b1;a3|b2,b3``; null without
    ``with_groups``) and ``groups_sha256``. Null and empty texts, and texts that
    the tokens do not spell exactly, have no tokens: zeros and an empty digest.
    Rows that repeat an id or a text are documents of their own. Other columns
    are not read.
    """
    rows = docs.selectExpr(f"cast(`{id_column}` as long) as id", f"`{text_column}` as text")
    encoded = materialize(rows.mapInArrow(_encode(left_file, right_file, with_groups), _RECORDS), "aligned")
    runs = encoded.where("bucket is not null").select("source", "bucket", "run")
    sources = runs.select("source").distinct().count()
    totals = _counted(runs, sources, fan_in)

    # Totals go to every part of their bucket, so that no part holds many runs.
    parts = max(1, math.ceil(sources / fan_in))
    runs = runs.withColumn("part", F.pmod(F.xxhash64("source"), F.lit(parts)).cast("int"))
    totals = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["bucket", "part"]
    shares = runs.groupBy(keys).cogroup(totals.groupBy(keys))
    shares = shares.applyInArrow(_shares, "source long, place int, n_best long, count_sum long")
    shares = shares.groupBy("source", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    documents = encoded.where("place is not null").drop("bucket", "run").join(shares, ["source", "place"], "left")
    zero = F.lit(0).cast("long")
    return documents.select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        "groups", "groups_sha256",
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every
    document, and how usual its links are in the whole corpus."""
    files = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    aligned = align_tokens(load_table(spark, folder, "documents"), *files, with_groups=False)
    return aligned.drop("groups")
