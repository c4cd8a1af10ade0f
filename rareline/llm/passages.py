"""Removal of word passages that an earlier document already holds.

Recurring passages are confirmed first. Every window of ``width`` words picks
its smallest phrase, and phrases seen in one document only rule out their
windows; the windows that are left are matched across all documents, which
names the first document that holds each. Pieces of that document's text are
then the passages to look for. Every shard of documents compiles the pieces
meant for it into Aho-Corasick automata and streams all its documents through
them; what the automata find is what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm import rolling
from rareline.llm.shards import dealt, opened, parcel_schema, parcels, sources, texts_of
from rareline.llm.texts import hashed_words, steps
from rareline.sources.tables import load_table

PHRASE = 5
#: Windows that start in one piece of a document; a piece is sent as a whole.
PIECE = 64
#: Passage text per automaton.
AUTOMATON_BYTES = 500_000
#: Matches that are extended together, about.
MATCHES = 200_000
#: Words that an automaton reads at once.
STRETCH = 200_000
#: Stands for the words beyond a piece; those of documents unknown to all pieces are 0.
_EDGE = 1
#: Shards that one row of a piece names at most.
ASKING = 10_000
_PHRASES = parcel_schema("key", "low", "high")
_WINDOWS = parcel_schema("key", "low", "high", "piece")
_RECURRING = parcel_schema("key")
_WANTED = parcel_schema("holder", "id", "piece")
_ASKED = parcel_schema("id", "piece")


class _Windows:
    """All windows of a shard's documents: hash, document and smallest phrase."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.texts = texts_of(docs)
        hashes, bounds = hashed_words(self.texts)
        self.n_words = np.diff(bounds)
        doc = np.repeat(np.arange(len(self.texts)), self.n_words)
        phrase = min(PHRASE, width)
        sums = rolling.prefix_sums(hashes)
        count = max(0, len(hashes) - width + 1)
        known = np.array(docs["id"].is_valid(), dtype=bool)
        start = np.flatnonzero((doc[:count] == doc[width - 1 :]) & known[doc[:count]]) if count else np.zeros(0, int)
        phrases = rolling.run_hashes(sums, slice(0, max(0, len(sums) - phrase)), slice(phrase, None), seed=1)
        self.phrase = phrases[rolling.anchors(phrases, width - phrase + 1)[start]]
        self.key = rolling.run_hashes(sums, start, start + width)
        self.doc = doc[start]
        self.id = docs["id"].fill_null(0).to_numpy()[self.doc]
        self.start = start - bounds[self.doc]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places where sorted columns change, the first place included."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _report(shard: int, buckets: int, keys: np.ndarray, ids: np.ndarray, **more: np.ndarray) -> pa.Table:
    """Each key of the shard once, with its smallest and largest document and
    what ``more`` says of the smallest."""
    order = np.lexsort((ids, keys))
    first = _starts(keys[order])
    last = np.append(first[1:], len(keys))[: len(first)] - 1
    low, high = order[first], order[last]
    dest = (keys[low] % np.uint64(buckets)).astype(np.int64)
    return parcels(dest, shard, key=keys[low], low=ids[low], high=ids[high], **{k: v[low] for k, v in more.items()})


def _first_holders(seen: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of a bucket in the order of keys, the entry with each key's
    smallest document, and which entries' keys recur in different documents."""
    keys, low, high = opened(seen, "key", np.uint64), opened(seen, "low", np.int64), opened(seen, "high", np.int64)
    order = np.lexsort((low, keys))
    first = _starts(keys[order])
    size = np.diff(np.append(first, len(keys)))
    most = np.maximum.reduceat(high[order], first) if len(first) else high
    return order, np.repeat(order[first], size), np.repeat(most, size) > np.repeat(low[order][first], size)


def _recurring(seen: pa.Table) -> pa.Table:
    """Tells every shard which of its keys recur in different documents."""
    order, _, recurs = _first_holders(seen)
    told = order[recurs]
    return parcels(sources(seen, "key", np.uint64)[told], 0, key=opened(seen, "key", np.uint64)[told])


def _wanted(seen: pa.Table) -> pa.Table:
    """Names, to every shard with a later document, the piece of the first
    document in which a recurring window starts."""
    order, holder, _ = _first_holders(seen)
    low, high, shard = opened(seen, "low", np.int64), opened(seen, "high", np.int64), sources(seen, "key", np.uint64)
    later = high[order] > low[holder]
    order, holder = order[later], holder[later]
    piece = opened(seen, "piece", np.int32)
    return parcels(shard[order], 0, holder=shard[holder], id=low[holder], piece=piece[holder])


def _asked(sent: pa.Table) -> pa.Table:
    """Asks the holders' shards once for every piece that a shard wants."""
    holder, ids, piece = opened(sent, "holder", np.int32), opened(sent, "id", np.int64), opened(sent, "piece", np.int32)
    order = np.lexsort((piece, ids, holder))
    order = order[_starts(holder[order], ids[order], piece[order])]
    return parcels(holder[order], sent["dest"][0].as_py(), id=ids[order], piece=piece[order])


def _phrases(width: int, buckets: int, docs: pa.Table) -> pa.Table:
    windows = _Windows(docs, width)
    return _report(docs["shard"][0].as_py(), buckets, windows.phrase, windows.id)


def _candidates(width: int, buckets: int, docs: pa.Table, recurring: pa.Table) -> pa.Table:
    if not len(docs) or not len(recurring):
        none = np.zeros(0, dtype=np.int64)
        return parcels(none, 0, key=none, low=none, high=none, piece=none)
    windows = _Windows(docs, width)
    held = np.isin(windows.phrase, opened(recurring, "key", np.uint64))
    piece = (windows.start[held] // PIECE).astype(np.int32)
    return _report(docs["shard"][0].as_py(), buckets, windows.key[held], windows.id[held], piece=piece)


def _passages(width: int, docs: pa.Table, asked: pa.Table) -> pa.Table:
    """Cuts the pieces that other shards ask for from the shard's documents."""
    wanted: dict[int, list[tuple[int, np.ndarray]]] = {}
    if len(docs) and len(asked):
        ids, piece, shard = opened(asked, "id", np.int64), opened(asked, "piece", np.int32), sources(asked, "id", np.int64)
        order = np.lexsort((piece, ids))
        first = _starts(ids[order], piece[order])
        for i, p, to in zip(ids[order][first], piece[order][first], np.split(shard[order], first[1:]), strict=True):
            wanted.setdefault(int(i), []).append((int(p) * PIECE, to))
    rows = []
    for i, text in zip(docs["id"].to_pylist(), texts_of(docs), strict=True) if wanted else ():
        words = text.split() if i in wanted else []
        for at, to in wanted.get(i, ()):
            passage = b" ".join(words[at : at + PIECE + width - 1])
            rows += [(i, passage, to[n : n + ASKING]) for n in range(0, len(to), ASKING)]
    ids, passages, shards = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table(
        {
            "id": pa.array(ids, pa.int64()),
            "passage": pa.array(passages, pa.binary()),
            "shards": pa.array(shards, pa.list_(pa.int32())),
        }
    )


def _coded(codes: np.ndarray) -> str:
    """Three characters per word, from separate ranges, keep the automaton's nodes narrow."""
    parts = np.empty((len(codes), 3), dtype="<u4")
    parts[:, 0], parts[:, 1], parts[:, 2] = codes & 255, 256 | (codes >> 8 & 255), 512 | codes >> 16
    return parts.tobytes().decode("utf-32-le")


def _occurrences(width: int, stream: np.ndarray, passages: list[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of the stream, ``width`` words or longer, that the passages
    hold: first place, end and document of the passage.

    Every window of ``width`` words holds one of the phrases that start at each
    ``step``-th word of a passage. The automaton locates these phrases, and
    each match is extended over equal words on both sides."""
    import ahocorasick

    phrase = (width + 1) // 2
    side = width - phrase
    step = side + 1
    edge = np.full(side, _EDGE, dtype=np.int32)
    around: dict[str, int] = {}
    for i, words in sorted(passages, key=lambda p: -p[0]):
        coded = _coded(np.concatenate([edge, words, edge]))
        for at in range(0, len(words) - phrase + 1, step):
            around[coded[3 * at : 3 * (at + phrase + 2 * side)]] = i
    phrases: dict[str, list[int]] = {}
    for n, text in enumerate(around):
        phrases.setdefault(text[3 * side : 3 * (side + phrase)], []).append(n)
    if not phrases:
        return
    automaton = ahocorasick.Automaton()
    for n, text in enumerate(phrases):
        automaton.add_word(text, n)
    automaton.make_automaton()

    parts = np.frombuffer("".join(around).encode("utf-32-le"), dtype="<i4").reshape(len(around), -1, 3)
    context = parts[:, :, 0] | (parts[:, :, 1] & 255) << 8 | (parts[:, :, 2] - 512) << 16
    holder = np.fromiter(around.values(), dtype=np.int64, count=len(around))
    places = np.concatenate(list(phrases.values()))
    size = np.array([len(x) for x in phrases.values()])
    first = np.cumsum(size) - size
    padded = np.concatenate([np.zeros(side, dtype=np.int32), stream, np.zeros(side, dtype=np.int32)])
    for begin in range(0, len(stream), STRETCH):
        found = list(automaton.iter(_coded(stream[begin : begin + STRETCH + phrase - 1])))
        found = np.array(found, dtype=np.int64).reshape(-1, 2)
        pairs = np.cumsum(size[found[:, 1]])
        for part in np.split(found, np.flatnonzero(np.diff(pairs // MATCHES, prepend=0))):
            times = size[part[:, 1]]
            at = np.repeat(begin + part[:, 0] // 3 - phrase + 1, times)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            own = places[np.repeat(first[part[:, 1]], times) + nth]
            before, after = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
            left = right = np.ones(len(at), dtype=bool)
            for n in range(side):
                left = left & (padded[at + side - 1 - n] == context[own, side - 1 - n])
                right = right & (padded[at + side + phrase + n] == context[own, side + phrase + n])
                before += left
                after += right
            long = before + phrase + after >= width
            yield (at - before)[long], (at + phrase + after)[long], holder[own[long]]


def _remove(width: int, docs: pa.Table, passages: pa.Table) -> pa.Table:
    words = [t.split() for t in texts_of(docs)]
    removed = np.zeros(len(words), dtype=np.int64)
    if len(docs) and len(passages):
        holders, texts = passages["id"].to_pylist(), passages["passage"].to_pylist()
        code: dict[bytes, int] = {}
        pieces = [np.array([code.setdefault(w, len(code) + _EDGE + 1) for w in t.split()], dtype=np.int32) for t in texts]
        # An unknown word ends each document, so that no match crosses into the next.
        stream = np.array([code.get(w, 0) for own in words for w in (*own, b"")], dtype=np.int32)
        size = np.array([len(own) + 1 for own in words])
        # Rows without an id come before all others: nothing is removed from them.
        ids = np.repeat(docs["id"].fill_null(np.iinfo(np.int64).min).to_numpy(), size)
        edges = np.zeros(len(stream) + 1, dtype=np.int32)
        for a, b in steps(texts, AUTOMATON_BYTES):
            for start, end, holder in _occurrences(width, stream, list(zip(holders[a:b], pieces[a:b], strict=True))):
                earlier = holder < ids[start]
                np.add.at(edges, start[earlier], 1)
                np.subtract.at(edges, end[earlier], 1)
        gone = np.cumsum(edges[:-1]) > 0
        first = np.cumsum(size) - size
        removed = np.add.reduceat(gone.astype(np.int64), first)
        for i in np.flatnonzero(removed):
            words[i] = [w for w, g in zip(words[i], gone[first[i] :], strict=False) if not g]
    return pa.table(
        {
            "id": docs["id"],
            "text": pa.array([b" ".join(own).decode() for own in words], pa.string()),
            "n_words": pa.array(removed + [len(own) for own in words], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        }
    )


def drop_repeated_passages(
    docs: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Removes every word inside a run of ``width`` words that also stands in a
    document with a smaller id.

    Returns one row per document: its id, ``text`` (the words left, joined by
    one space), ``n_words`` (before) and ``n_removed``; other columns are not
    read. Words are runs without ASCII white space. A null text has no words.
    Rows without an id keep their words and remove none elsewhere; rows with
    the same id do not remove each other's words.
    """
    docs, shards = dealt(docs, id_column, text_column)
    by_shard = docs.groupBy("shard")
    phrases = by_shard.applyInArrow(lambda own: _phrases(width, shards, own), _PHRASES)
    recurring = phrases.groupBy("dest").applyInArrow(_recurring, _RECURRING)
    windows = by_shard.cogroup(recurring.groupBy("dest")).applyInArrow(
        lambda own, sent: _candidates(width, shards, own, sent), _WINDOWS
    )
    wanted = windows.groupBy("dest").applyInArrow(_wanted, _WANTED)
    asked = wanted.groupBy("dest").applyInArrow(_asked, _ASKED)
    passages = by_shard.cogroup(asked.groupBy("dest")).applyInArrow(
        lambda own, sent: _passages(width, own, sent), "id long, passage binary, shards array<int>"
    )
    passages = passages.select(F.explode("shards").alias("dest"), "id", "passage")
    out = by_shard.cogroup(passages.groupBy("dest")).applyInArrow(
        lambda own, sent: _remove(width, own, sent), "id long, text string, n_words long, n_removed long"
    )
    return out.withColumnRenamed("id", id_column)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 or more words that earlier
    documents hold: word counts and the digest of the text that is left."""
    kept = drop_repeated_passages(load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
