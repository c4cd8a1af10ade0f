"""Removal of long byte strings that stand more than once in a collection.

Every window of ``width`` bytes picks its smallest run of ``width / 2`` bytes, its
anchor. Equal windows share the anchor and their place around it, so only the
surroundings of equal anchors have to be compared. Surroundings that recur as
a whole are settled by their hash. The others are sorted column by column: a
multi-string Burrows-Wheeler construction that puts one more byte in front of
every string each round and updates the order and the common prefix lengths.
Common prefixes of ``width`` bytes mark the repeated windows.

An anchor with very many surroundings, as in a passage that many documents quote,
is not sorted in one place: each of its windows is counted by its own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm import rolling
from rareline.llm.shards import dealt, opened, parcel_schema, parcels, sources, texts_of
from rareline.sources.tables import load_table

_PIECE = 1 << 20
#: Strings that one construction sorts at a time.
_SORTED_TOGETHER = 20_000
#: Different surroundings of an anchor, in a shard and in all, above which its
#: windows are counted by hash.
_LISTED = 16
_SORTED_PER_ANCHOR = 1_000
_ALL = 1 << 30

_COUNTS = parcel_schema("anchor", "context", "count")
_VERDICTS = parcel_schema("context", "low", "high", "sent", "common", "window")
_STRINGS = parcel_schema("anchor", "context", "before", "starts", "length", "bytes", "window", "again")


def _joined(schema: str, *tables: pa.Table) -> pa.Table:
    """Parcels of different columns as one table; missing columns are empty."""
    names = [column.split()[0] for column in schema.split(", ")]
    none = pa.table({n: pa.array([], pa.int32() if n in ("dest", "source") else pa.binary()) for n in names})
    table = pa.concat_tables([none, *tables], promote_options="default")
    return pa.table({n: table[n] if n in ("dest", "source") else table[n].fill_null(b"") for n in names})


class _Contexts:
    """Surroundings of all anchors in a shard: the windows that start at bytes
    ``low`` to ``high`` pick the anchor at ``place``."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        texts = texts_of(docs)
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.text = b"".join(texts)
        self.data = np.frombuffer(self.text, dtype=np.uint8)
        room = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.data))
        found = [
            self._piece(at, self.data[at : at + _PIECE + width - 1], room[at : at + _PIECE] >= width, width)
            for at in range(0, len(self.data), _PIECE)
        ]
        found = found or [[np.zeros(0, dtype=np.int64)] * 3 + [np.zeros(0, dtype=np.uint64)] * 2]
        self.low, self.high, self.place, self.anchor, self.context = map(np.concatenate, zip(*found, strict=True))

    @staticmethod
    def _piece(at: int, data: np.ndarray, fits: np.ndarray, width: int) -> list[np.ndarray]:
        sums, size = rolling.byte_sums(data), width // 2
        runs = rolling.run_hashes(sums, slice(0, max(0, len(sums) - size)), slice(size, None), seed=1)
        picked = rolling.anchors(runs, width - size + 1)
        start = np.flatnonzero(fits[: len(picked)])
        picked = picked[start]
        first = np.flatnonzero((np.diff(picked, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        last = np.append(first[1:], len(start))[: len(first)] - 1
        low, high, place = start[first], start[last], picked[first]
        around = rolling.run_hashes(sums, low, high + width, seed=2)
        shape = ((high - low) * width + (place - low)).astype(np.uint64)
        return [low + at, high + at, place + at, runs[place], rolling.mix(around ^ rolling.mix(shape))]

    def windows(self, anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window that picks one of ``anchors``."""
        which = np.isin(self.anchor, anchors)
        low, count = self.low[which], (self.high - self.low + 1)[which]
        start = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        window = np.zeros(len(start), dtype=np.uint64)
        for at in range(0, len(self.data), _PIECE):
            i, j = np.searchsorted(start, [at, at + _PIECE])
            if i < j:
                sums = rolling.byte_sums(self.data[at : at + _PIECE + width - 1])
                window[i:j] = rolling.run_hashes(sums, start[i:j] - at, start[i:j] - at + width, seed=3)
        return start, window


def _count(width: int, buckets: int, docs: pa.Table) -> pa.Table:
    """Each distinct surrounding of the shard once, with its number; an anchor
    with many of them only once, with the number -1."""
    own = _Contexts(docs, width)
    context, first, count = np.unique(own.context, return_index=True, return_counts=True)
    anchors, which, different = np.unique(own.anchor[first], return_inverse=True, return_counts=True)
    listed, common = different[which] <= _LISTED, anchors[different > _LISTED]
    anchor = np.concatenate([own.anchor[first][listed], common])
    context = np.concatenate([context[listed], np.zeros_like(common)])
    count = np.concatenate([count[listed], np.full(len(common), -1)]).astype(np.int32)
    dest = (anchor % np.uint64(buckets)).astype(np.int64)
    return parcels(dest, docs["shard"][0].as_py(), anchor=anchor, context=context, count=count)


def _judge(sent: pa.Table) -> pa.Table:
    """Answers each shard: surroundings that recur as a whole, those to send for
    comparison because their anchor recurs with other surroundings, and common
    anchors, whose windows are to be counted instead."""
    anchor, context = opened(sent, "anchor", np.uint64), opened(sent, "context", np.uint64)
    order = np.lexsort((context, anchor))
    anchor, context = anchor[order], context[order]
    shard, count = sources(sent, "anchor", np.uint64)[order], opened(sent, "count", np.int32)[order]
    new_context = np.diff(context, prepend=~context[:1]) != 0
    new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
    new_context |= new_anchor
    if len(anchor):
        own = np.cumsum(new_context) - 1
        whole = np.bincount(own, weights=count)[own] > 1
        group = np.cumsum(new_anchor) - 1
        different = np.bincount(group, weights=new_context)[group]
        common = (different > _SORTED_PER_ANCHOR) | (np.bincount(group, weights=count < 0)[group] > 0)
        whole &= ~common
        compare = (different > 1) & new_context & ~common
    else:
        whole = compare = common = np.zeros(0, dtype=bool)
    told = whole | compare
    verdicts = parcels(
        shard[told],
        0,
        context=context[told],
        low=np.zeros(told.sum(), dtype=np.int32),
        high=np.where(whole[told], _ALL, -1).astype(np.int32),
        sent=compare[told].astype(np.int8),
    )
    shard, anchor = shard[common], anchor[common]
    order = np.lexsort((anchor, shard))
    shard, anchor = shard[order], anchor[order]
    once = (np.diff(shard, prepend=-1) != 0) | (np.diff(anchor, prepend=~anchor[:1]) != 0)
    return _joined(_VERDICTS, verdicts, parcels(shard[once], 0, common=anchor[once]))


def _strings(width: int, buckets: int, docs: pa.Table, verdicts: pa.Table) -> pa.Table:
    """The surroundings that are to be compared, as bytes, and the hashes of
    the windows that are to be counted, each once."""
    own = _Contexts(docs, width) if len(docs) and len(verdicts) else None
    wanted = opened(verdicts, "context", np.uint64)[opened(verdicts, "sent", np.int8) > 0]
    if own is None:
        return _joined(_STRINGS)
    shard = docs["shard"][0].as_py()
    window, count = np.unique(own.windows(opened(verdicts, "common", np.uint64), width)[1], return_counts=True)
    spread = buckets + (window % np.uint64(8 * buckets)).astype(np.int64)
    counted = parcels(spread, shard, window=window, again=(count > 1).astype(np.int8))
    context, first = np.unique(own.context, return_index=True)
    first = first[np.isin(context, wanted)]
    dest = (own.anchor[first] // np.uint64(7) % np.uint64(buckets)).astype(np.int64)
    first = first[np.argsort(dest, kind="stable")]
    dest.sort()
    low, high = own.low[first], own.high[first]
    out = parcels(
        dest,
        shard,
        anchor=own.anchor[first],
        context=own.context[first],
        before=(own.place[first] - low).astype(np.int32),
        starts=(high - low + 1).astype(np.int32),
        length=(high - low + width).astype(np.int32),
    )
    cuts = np.flatnonzero(np.diff(dest, prepend=-1, append=-1))
    joined = [
        b"".join(own.text[a : b + width] for a, b in zip(low[i:j], high[i:j], strict=True))
        for i, j in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    return _joined(_STRINGS, out.append_column("bytes", pa.array(joined, pa.binary())), counted)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of values[low..high] for every pair."""
    span = np.maximum(high - low + 1, 1)
    level = np.frexp(span)[1] - 1
    table = [values]
    for step in range(int(level.max(initial=0))):
        width = 1 << step
        following = table[-1].copy()
        np.minimum(table[-1][:-width], table[-1][width:], out=following[:-width])
        table.append(following)
    table = np.stack(table)
    return np.minimum(table[level, low], table[level, high - (1 << level) + 1])


def repeated_starts(columns: np.ndarray, width: int) -> np.ndarray:
    """Marks where strings share ``width`` symbols with another string.

    ``columns`` holds aligned strings, one per column of the array, with 0
    beside them. Each round takes the symbols of one more position, from the
    last to the first: strings are ordered by what follows that position, so a
    stable sort by the new symbol gives the next order, and the common prefix
    of neighbours is one more than the least one between them before.
    """
    depth, count = columns.shape
    marked = np.zeros((depth, count), dtype=bool)
    order, common = np.arange(count), np.zeros(count, dtype=np.int32)
    for at in range(depth - 1, -1, -1):
        symbols = columns[at][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.zeros(count, dtype=bool)
        same[1:] = (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)
        which = np.flatnonzero(same)
        following = np.zeros(count, dtype=np.int32)
        following[which] = 1 + _range_minima(common, moved[which - 1] + 1, moved[which])
        # Strings that both end here share nothing yet, however they are ordered.
        order, common = order[moved], following
        long = np.flatnonzero(common >= width)
        marked[at, order[long]] = True
        marked[at, order[long - 1]] = True
    return marked


def _compare(width: int, sent: pa.Table) -> pa.Table:
    """Finds the repeated windows among strings with equal anchors, and among
    the windows sent as hashes."""
    shard = sources(sent, "anchor", np.uint64)
    anchor, context = opened(sent, "anchor", np.uint64), opened(sent, "context", np.uint64)
    before, starts, length = (opened(sent, n, np.int32).astype(np.int64) for n in ("before", "starts", "length"))
    text = opened(sent, "bytes", np.uint8)
    offset = np.cumsum(length) - length
    order = np.argsort(anchor, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]])), len(order))
    found: list[list[np.ndarray]] = []
    reach = width - width // 2
    i = 0
    while i < len(edges) - 1:
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + _SORTED_TOGETHER, side="right")) - 1)
        group = order[edges[i] : edges[j]]
        rows = np.zeros((len(group), reach + width + 1), dtype=np.uint16)
        for row, k in enumerate(group):
            left = reach - before[k]
            rows[row, left : left + length[k]] = text[offset[k] : offset[k] + length[k]]
            rows[row, left : left + length[k]] += 1
        marked = repeated_starts(np.ascontiguousarray(rows.T), width).T
        edge = np.diff(np.pad(marked.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1] - 1
        k = group[row]
        left = reach - before[k]
        found.append([shard[k], context[k], low - left, np.minimum(high - left, starts[k] - 1)])
        i = j
    dest, context, low, high = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
    compared = parcels(
        dest,
        0,
        context=context.astype(np.uint64),
        low=low.astype(np.int32),
        high=high.astype(np.int32),
        sent=np.zeros(len(dest), dtype=np.int8),
    )
    return _joined(_VERDICTS, compared, _recurring(sent))


def _recurring(sent: pa.Table) -> pa.Table:
    """Tells every shard which of its counted windows stand more than once."""
    window, again = opened(sent, "window", np.uint64), opened(sent, "again", np.int8)
    order = np.argsort(window, kind="stable")
    window = window[order]
    own = np.cumsum(np.diff(window, prepend=window[:1]) != 0)
    told = np.bincount(own, weights=1 + again[order])[own] > 1
    return parcels(sources(sent, "window", np.uint64)[order][told], 0, window=window[told])


def _remove(width: int, docs: pa.Table, verdicts: pa.Table) -> pa.Table:
    own = _Contexts(docs, width)
    cover = np.zeros(len(own.data) + 1, dtype=np.int32)
    context, low, high = (opened(verdicts, n, t) for n, t in (("context", np.uint64), ("low", np.int32), ("high", np.int32)))
    told = high >= low
    context, low, high = context[told], low[told], high[told]
    order = np.argsort(own.context, kind="stable")
    first = np.searchsorted(own.context[order], context, side="left")
    count = np.searchsorted(own.context[order], context, side="right") - first
    which = np.repeat(np.arange(len(context)), count)
    place = order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]]
    begin = own.low[place] + low[which]
    end = np.minimum(own.low[place] + high[which].astype(np.int64), own.high[place]) + width
    np.add.at(cover, begin, 1)
    np.add.at(cover, end, -1)
    recurring = opened(verdicts, "window", np.uint64)
    if len(recurring):
        start, window = own.windows(opened(verdicts, "common", np.uint64), width)
        start = start[np.isin(window, recurring)]
        cover[start] += 1
        cover[start + width] -= 1
    gone = np.cumsum(cover[:-1]) > 0
    edges = np.cumsum(own.sizes)
    kept, removed, spans = [], [], []
    for a, b in zip(edges - own.sizes, edges, strict=True):
        part = gone[a:b]
        removed.append(int(part.sum()))
        spans.append(int((np.diff(part.view(np.int8), prepend=0) == 1).sum()) if removed[-1] else 0)
        kept.append(own.data[a:b][~part].tobytes() if removed[-1] else own.text[a:b])
    return pa.table(
        {
            "id": docs["id"],
            "content": pa.array(kept, pa.binary()),
            "n_bytes": pa.array(own.sizes),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
        }
    )


def drop_repeated_bytes(
    docs: DataFrame, width: int = 400, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Removes every byte inside a string of ``width`` bytes that starts
    anywhere else in the collection too, in the same document or another.

    Returns one row per document: its id, ``content`` (the bytes left, which
    may cut a character in two), ``n_bytes`` (before), ``n_removed`` and
    ``n_spans`` (runs removed); other columns are not read. A null text is
    empty. Each row is a document of its own, so the text of a repeated row
    is a repeat.
    """
    docs, shards = dealt(docs, id_column, text_column)
    sorters = -(-shards // 8)
    by_shard = docs.groupBy("shard")
    counts = by_shard.applyInArrow(lambda own: _count(width, shards, own), _COUNTS)
    verdicts = counts.groupBy("dest").applyInArrow(lambda sent: _judge(sent), _VERDICTS)
    strings = by_shard.cogroup(verdicts.groupBy("dest")).applyInArrow(
        lambda own, sent: _strings(width, sorters, own, sent), _STRINGS
    )
    found = strings.groupBy("dest").applyInArrow(lambda sent: _compare(width, sent), _VERDICTS)
    out = by_shard.cogroup(verdicts.unionByName(found).groupBy("dest")).applyInArrow(
        lambda own, sent: _remove(width, own, sent),
        "id long, content binary, n_bytes long, n_removed long, n_spans long",
    )
    return out.withColumnRenamed("id", id_column)


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that stand more than once:
    byte counts, removed runs and the digest of the bytes that are left."""
    kept = drop_repeated_bytes(load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
