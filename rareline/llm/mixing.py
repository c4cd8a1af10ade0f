"""Mixing of sources to target weights by balanced sampling.

Every source gets a share of all words. A document is repeated as often as its
target allows as a whole; what is left over is a fractional probability of one
more copy. The cube method decides these: it moves the probabilities of a few
documents at a time along a direction that changes neither the expected words
nor the expected documents, until one of them is 0 or 1. Groups of documents
are decided independently, the at most two open documents of each group meet
in the next round, and only the last two of a source are rounded.
"""

from __future__ import annotations

import math
import random
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm.texts import row_key
from rareline.sources.storage import materialize
from rareline.sources.tables import load_table

WORDS = r"[^\x20\x09-\x0D]+"
#: Documents that one task balances at a time.
GROUP = 4096


def targets(sizes: dict[str | None, int], weights: tuple[int, ...], most: int) -> dict[str | None, float]:
    """Splits the total size by weight; a source gets at most ``most`` times its
    own size and what it cannot take is shared again. Weights follow the
    sources' order by code point, a null source last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if share * weight[s] > most * sizes[s]]
        if not above:
            return out | {s: share * weight[s] for s in open_sources}
        out |= {s: float(most * sizes[s]) for s in above}
        left -= sum(out[s] for s in above)
        open_sources = [s for s in open_sources if s not in out]
    return out


def balance(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Moves chances to 0 or 1, keeping their sum and the expected size, until
    at most two stay open."""
    chances = list(chances)
    open_units = []
    for unit, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        open_units.append(unit)
        while len(open_units) > 2:
            a, b, c = open_units
            step = [sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b]]
            if not any(step):
                step = [1, -1, 0]
            ahead = min(((1 - chances[u]) / s if s > 0 else -chances[u] / s) for u, s in zip(open_units, step, strict=True) if s)
            back = min((chances[u] / s if s > 0 else (chances[u] - 1) / s) for u, s in zip(open_units, step, strict=True) if s)
            move = ahead if rng.random() * (ahead + back) < back else -back
            for u, s in zip(open_units, step, strict=True):
                moved = chances[u] + move * s
                chances[u] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            open_units = [u for u in open_units if 0 < chances[u] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Rounds the last open chances so that the total size changes least."""
    open_units = [u for u, c in enumerate(chances) if 0 < c < 1]
    expected = sum(sizes[u] * chances[u] for u in open_units)
    best = min(
        product((0.0, 1.0), repeat=len(open_units)),
        key=lambda taken: abs(sum(sizes[u] * t for u, t in zip(open_units, taken, strict=True)) - expected),
    )
    chances = list(chances)
    for unit, taken in zip(open_units, best, strict=True):
        chances[unit] = taken
    return chances


def _decide(level: int, last: bool):
    def decide(units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["id", "text"], ignore_index=True)
        seed = f"{units.source[0]}:{units.group[0]}:{level}"
        sizes = units["size"].tolist()
        chances = balance(sizes, units.chance.tolist(), random.Random(seed))
        units["chance"] = land(sizes, chances) if last else chances
        return units

    return decide


def mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often a mix of all sources takes each document.

    Sizes are words (runs without ASCII white space; null: 0). All sources
    together share as many words as the table has, see ``targets``; the number
    of sources must fit the driver. Returns one row per document: id,
    ``text_hash``, source, ``size``, ``source_size``, ``target`` (of its
    source), ``copies`` (at most ``most``) and ``taken`` (size times copies).
    Empty documents are taken as often as their source allows as a whole. The
    result depends on ids and texts alone, not on the run.
    """
    row = row_key(id_column, text_column)
    sized = docs.select(
        row["id"].cast("long").alias("id"),
        row["text"].alias("text"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "sizes")
    totals = {r.source: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes = {s: r["size"] for s, r in totals.items()}
    target = targets(sizes, weights, most)
    rows = [
        (s, sizes[s], target[s], math.floor(ratio), ratio - math.floor(ratio), math.ceil(totals[s].n / GROUP))
        for s in totals
        for ratio in [round(target[s] / sizes[s], 12) if sizes[s] else 0.0]
    ]
    shares = sized.sparkSession.createDataFrame(
        rows, "share_source string, source_size long, target double, whole int, part double, groups int"
    )
    joined = sized.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("share_source"))).drop("share_source")
    units = joined.withColumn("chance", F.when(F.col("size") > 0, F.col("part")).otherwise(0.0))
    columns = ["id", "text", "source", "size", "source_size", "target", "whole", "chance"]
    group, largest = F.pmod(F.xxhash64("id", "text"), "groups"), max((r.n for r in totals.values()), default=0)
    decided: list[DataFrame] = []
    level = 0
    while True:
        last = largest <= GROUP
        units = units.withColumn("group", F.lit(0).cast("long") if last else group.cast("long"))
        schema = units.select(*columns, "groups", "group").schema
        flown = units.select(*columns, "groups", "group").groupBy("source", "group").applyInPandas(_decide(level, last), schema)
        flown = materialize(flown, "balanced")
        decided.append(flown.where("chance in (0, 1)").select(columns))
        if last:
            break
        # At most two documents of each group are still open.
        largest = 2 * math.ceil(largest / GROUP)
        units = flown.where("chance not in (0, 1)").withColumn("groups", F.ceil(2 * F.col("groups") / GROUP).cast("int"))
        level += 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return out.select(
        F.col("id").alias(id_column),
        F.col("text").alias("text_hash"),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options
) -> DataFrame:
    """The mixed table itself: each row of ``docs`` as often as ``mixture``
    takes it. Rows that repeat both id and text stand in as one, with the
    copies of all."""
    taken = mixture(docs, id_column=id_column, text_column=text_column, source_column=source_column, **options)
    taken = taken.groupBy(F.struct(F.col(id_column).alias("id"), F.col("text_hash").alias("text")).alias("__row"))
    taken = taken.agg(F.sum("copies").cast("int").alias("__copies")).where("__copies > 0")
    keyed = docs.withColumn("__row", row_key(id_column, text_column)).join(taken, "__row").dropDuplicates(["__row"])
    return keyed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__row", "__copies", "__copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a balanced mix of all sources takes from each document."""
    mixed = mixture(load_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
