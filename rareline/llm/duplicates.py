"""Near-duplicate documents by odd sketches.

Each document is the set of its five-word shingles. MinHash samples of the set
are cut into bands, and documents that agree on a band are candidates. All
samples of a document are also folded into a short parity bitmap; the number of
bits in which two bitmaps differ estimates high similarities closely, so few
candidates below the threshold reach the exact comparison of the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm import rolling
from rareline.operators.graph import components
from rareline.llm.texts import hashed_words, row_key, steps
from rareline.sources.storage import materialize
from rareline.sources.tables import load_table

BANDS, ROWS = 30, 4
#: All samples enter the sketch, the first BANDS * ROWS also the bands.
SAMPLES = 360
SKETCH_BITS = 1536
#: How far below the threshold an estimate may fall: over four standard errors.
MARGIN = 0.08

_FACTORS, _SHIFTS = (
    (rolling.mix(np.arange(SAMPLES, dtype=np.uint64), seed) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for seed in (1, 2)
)


def _shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The set of shingle hashes of every text, sorted."""
    hashes, bounds = hashed_words([t.lower() for t in texts])
    sums = rolling.prefix_sums(hashes)
    runs = rolling.run_hashes(sums, slice(0, max(0, len(sums) - size)), slice(size, None), seed=size)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            short = rolling.run_hashes(sums, np.array([a]), np.array([b]), seed=int(b - a))
            out.append(short if b > a else short[:0])
    return out


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash samples per non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), SAMPLES), dtype=np.uint32)
    for i in range(SAMPLES):
        out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], first)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    parts = samples[:, : BANDS * ROWS].reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(samples), 0)
    for row in range(ROWS):
        out = rolling.mix(out ^ parts[:, :, row])
    return out.view(np.int64)


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples that fall on each bit."""
    numbered = samples.astype(np.uint64) | (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    place = (rolling.mix(numbered, 3) % np.uint64(SKETCH_BITS)).astype(np.int64)
    place += np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def most_different_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for a, b in steps(texts):
                sets = _shingles(texts[a:b], size)
                full = np.array([len(s) > 0 for s in sets])
                samples = np.zeros((b - a, SAMPLES), dtype=np.uint32)
                if full.any():
                    samples[full] = _samples([s for s in sets if len(s)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][a:b],
                        batch["row"][a:b],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        _lists(_bands(samples)),
                        _lists(_sketches(samples)),
                    ],
                    ["id", "row", "n_shingles", "node", "bands", "sketch"],
                )

    return sign


def _confirmed(size: int, percent: int):
    """Keeps the pairs whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[c].cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))
            linked = []
            for a, b in steps(left):
                for x, y in zip(_shingles(left[a:b], size), _shingles(right[a:b], size), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


#: Members of a band group that one task holds, and probes it compares with them.
_BLOCK = 10_000
_SIGNATURES = (
    "id long, row struct<id: long, text: long>, n_shingles long, node binary, bands array<long>, sketch array<long>"
)
_BITS = "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for a, b in steps(texts):
                shingles = pa.array([s.tobytes() for s in _shingles(texts[a:b], size)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["node"][a:b], shingles], ["node", "shingles"])

    return sets


def _in_common(shingles: np.ndarray, others: list[bytes]) -> np.ndarray:
    """How many shingles each of the other sets shares with one set."""
    flat = np.frombuffer(b"".join(others), dtype=np.uint64)
    place = np.minimum(np.searchsorted(shingles, flat), len(shingles) - 1)
    return np.add.reduceat(shingles[place] == flat, np.cumsum([0] + [len(o) // 8 for o in others[:-1]]), dtype=np.int64)


class _Members:
    """Members of a band group as arrays."""

    def __init__(self, table: pa.Table, names: dict[bytes, int]) -> None:
        self.node, self.sets = table["node"].to_pylist(), table["shingles"].to_pylist()
        self.part = np.array([names.setdefault(r, len(names)) for r in table["root"].to_pylist()])
        self.sizes = table["n_shingles"].to_numpy()
        rows = lambda c: table[c].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
        self.sketches, self.bands = rows("sketch"), rows("bands")


def _joined(limit: int, percent: int):
    """Compares every probe of a band group with the members of other components
    whose sketches and sizes allow a link, by the full sets, and returns links
    that join all that belong together: fewer than there are sets, however many
    pairs are alike. A pair is compared in its first common band only."""

    def find(members: pa.Table, probes: pa.Table) -> pa.Table:
        links: list[tuple] = []
        if len(members) and len(probes):
            names: dict[bytes, int] = {}
            band = np.int64(members["band"][0].as_py()).view(np.uint64)
            whole, asking = (_Members(t.sort_by("node"), names) for t in (members, probes))
            for i, node in enumerate(asking.node):
                small, large = np.minimum(whole.sizes, asking.sizes[i]), np.maximum(whole.sizes, asking.sizes[i])
                others = np.flatnonzero((100 * small >= percent * large) & (whole.part != asking.part[i]))
                apart = np.bitwise_count(whole.sketches[others] ^ asking.sketches[i]).sum(axis=1, dtype=np.int64)
                others = others[np.argsort(apart, kind="stable")][: np.count_nonzero(apart <= limit)]
                first = (whole.bands[others] == asking.bands[i]).argmax(axis=1)
                others = others[asking.bands[i][first] == band]
                shingles, taken = np.frombuffer(asking.sets[i], dtype=np.uint64), 8
                while len(others):
                    # The nearest first: a link leaves out all others of its component.
                    near, others = others[:taken], others[taken:]
                    both = _in_common(shingles, [whole.sets[k] for k in near])
                    for k in near[100 * both >= percent * (whole.sizes[near] + len(shingles) - both)]:
                        old, new = whole.part[k], asking.part[i]
                        if old != new:
                            links.append((node, whole.node[k]))
                            for side in (whole, asking):
                                side.part[side.part == old] = new
                    others, taken = others[whole.part[others] != asking.part[i]], 8 * taken
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return find


class _Links:
    """Confirmed links between distinct shingle sets, and their components."""

    def __init__(self, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> None:
        self.nodes, self.texts, self.size, self.percent = nodes, texts, size, percent
        self.links: DataFrame | None = None
        self.roots: DataFrame | None = None

    def confirm(self, pairs: DataFrame) -> None:
        """Compares the full sets of the pairs (a, b) and joins those alike."""
        a, b = (self.texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        both = pairs.select("a", "b").join(a, "a").join(b, "b")
        self.join(both.mapInArrow(_confirmed(self.size, self.percent), "a binary, b binary"))

    def join(self, links: DataFrame) -> None:
        """Adds links (a, b) between sets."""
        new = materialize(links, "links")
        if self.links is None or not new.isEmpty():
            self.links = new if self.links is None else new.unionByName(self.links)
            self.roots = components(self.links)

    def rooted(self, table: DataFrame) -> DataFrame:
        return table.join(self.roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _link(nodes: DataFrame, texts_of, size: int, percent: int) -> DataFrame:
    """Components of the distinct sets as (node, root), for linked sets."""
    limit = most_different_bits(percent / 100 - MARGIN)
    members = nodes.select("node", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(members.join(groups, "band"), "band-groups")
    shared = members.select("node").distinct().join(nodes.select("node", "n_shingles", "bands", "sketch", "row"), "node")
    shared = materialize(shared, "band-sketches")
    links = _Links(shared, materialize(texts_of(shared.select("node", "row")), "band-texts"), size, percent)

    # Every member against its group's leader.
    sketches = shared.select("node", "n_shingles", "sketch")
    pairs = members.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    links.confirm(pairs.where(alike & (F.expr(_BITS) <= limit)))

    # Groups of more than two sets that still hold several components: all
    # members outside the largest one against the whole group, in blocks of both.
    rooted = links.rooted(members.where("n > 2").select("band", "node", "n"))
    largest = (
        rooted.groupBy("band", "root")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("band")
        .agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
    )
    split = materialize(rooted.join(largest, "band"), "split-groups")
    sets = links.texts.join(split.select("node").distinct(), "node").select("node", "text")
    sets = materialize(sets.mapInArrow(_sets(size), "node binary, shingles binary"), "sets")
    facts = shared.select("node", "n_shingles", "bands", "sketch").join(sets, "node")
    split = split.join(facts, "node").withColumn("blocks", F.ceil(F.col("n") / _BLOCK).cast("int"))
    own, every = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.explode(F.expr("sequence(0, blocks - 1)"))
    keys = ["band", "block", "asking"]
    keep = [*keys, "node", "root", "n_shingles", "bands", "sketch", "shingles"]
    whole = split.withColumn("block", own).withColumn("asking", every).select(keep)
    probes = split.where("root != main").withColumn("asking", own).withColumn("block", every).select(keep)
    found = whole.groupBy(keys).cogroup(probes.toDF(*keep).groupBy(keys))
    links.join(found.applyInArrow(_joined(limit, percent), "a binary, b binary"))
    return links.roots


def _grouped(docs: DataFrame, percent: int, size: int, id_column: str, text_column: str) -> DataFrame:
    keyed = docs.withColumn("__row", row_key(id_column, text_column))
    texts = keyed.select("__row", F.col(text_column).alias("text"))
    signed = keyed.select(F.col(id_column).cast("long").alias("id"), F.col("__row").alias("row"), F.col(text_column).alias("text"))
    signed = materialize(signed.mapInArrow(_signatures(size), _SIGNATURES), "signatures")
    nodes = signed.where("node is not null").groupBy("node")
    nodes = nodes.agg(*(F.any_value(c).alias(c) for c in ("bands", "sketch", "n_shingles")), F.min("row").alias("row"), F.min("id").alias("id"))
    nodes = materialize(nodes, "distinct-sets")

    def texts_of(wanted: DataFrame) -> DataFrame:
        found = texts.join(wanted.withColumnRenamed("row", "__row"), "__row")
        return found.select("node", "text").dropDuplicates(["node"])

    rooted = nodes.select("node", "id").join(_link(nodes, texts_of, size, percent), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    facts = signed.select("row", "n_shingles", "node", "id").distinct().join(named, "node", "left")
    facts = facts.select(
        F.col("row").alias("__row"),
        F.col("n_shingles").alias("__n"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("__component"),
    )
    return (
        keyed.join(facts, "__row")
        .withColumns(
            {
                "n_shingles": F.col("__n"),
                "component_id": F.col("__component"),
                "kept": F.col(id_column).eqNullSafe(F.col("__component")),
            }
        )
        .drop("__n", "__component")
    )


def near_duplicates(
    docs: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles overlap by at least
    ``percent`` percent of their union, directly or through others.

    Returns the rows of ``docs`` with ``n_shingles`` (size of the set),
    ``component_id`` (smallest id in the group) and ``kept`` (true for the row
    with that id); they replace input columns of these names. Words are runs
    without ASCII white space, A-Z in lower case. A text of fewer words is one
    shingle; one without words, or null, is linked with nothing and is a group
    of its own. Rows without an id never name a group; a group of such rows has
    a null ``component_id`` and keeps all of them.
    """
    return _grouped(docs, percent, size, id_column, text_column).drop("__row")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with their columns.
    Rows that repeat both id and text stand in as one."""
    kept = _grouped(docs, percent, size, id_column, text_column).where("kept").dropDuplicates(["__row"])
    return kept.select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share at least 85% of
    their five-word shingles, and whether it stays when one per group does."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs, percent=85).select("doc_id", "n_shingles", "component_id", "kept")
