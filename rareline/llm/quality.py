"""Document quality from raw bytes.

A small convolutional network in numpy: each byte has a learned vector, filters
read chunks of 16 bytes that overlap by half and cover the whole text, every
filter keeps its strongest response anywhere in the document, and these are
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm.texts import STEP_BYTES, steps
from rareline.sources.tables import load_table

BLOCK = 8
DEPTH = 8
FILTERS = 32
#: Rows that training takes at most; they are collected to the driver.
TRAINING_ROWS = 6000

Weights = dict[str, np.ndarray]


def initial(seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    vectors = draw(256, DEPTH, scale=0.5)
    vectors[0] = 0
    return {
        "vectors": vectors,
        "first": draw(BLOCK * DEPTH, FILTERS, scale=0.15),
        "second": draw(BLOCK * DEPTH, FILTERS, scale=0.15),
        "shift": np.zeros(FILTERS, dtype=np.float32),
        "mix": draw(FILTERS, scale=0.1),
        "bias": np.zeros(1, dtype=np.float32),
    }


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as rows of ``BLOCK`` bytes, each text filled up with zeros and
    followed by at least one more row, and the first row of every text."""
    rows = [-(-max(len(t), 1) // BLOCK) + 1 for t in texts]
    data = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, rows, strict=True))
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, BLOCK), np.cumsum([0, *rows])


def _responses(weights: Weights, blocks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block vectors, and every filter's response to every chunk of two blocks."""
    vectors = weights["vectors"][blocks].reshape(len(blocks), -1)
    out = vectors @ weights["first"] + weights["shift"]
    out[:-1] += (vectors @ weights["second"])[1:]
    np.maximum(out, 0, out=out)
    out[first[1:] - 1] = 0  # the row that only closes a text
    return vectors, out


def _chance(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(pooled.astype(np.float64) @ weights["mix"] + weights["bias"][0], -30, 30)))


def score_texts(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """The probability of good quality for each text."""
    out = []
    for a, b in steps(texts, STEP_BYTES // 4):
        blocks, first = _blocks(texts[a:b])
        pooled = np.zeros((b - a, FILTERS), dtype=np.float32)
        size = STEP_BYTES // BLOCK
        if len(blocks) <= size:
            pooled = np.maximum.reduceat(_responses(weights, blocks, first)[1], first[:-1], axis=0)
        else:  # one long text, taken in parts that share a block
            for at in range(0, len(blocks) - 1, size):
                part = blocks[at : at + size + 1]
                found = _responses(weights, part, np.array([0, len(part)]))[1]
                pooled = np.maximum(pooled, found.max(axis=0, keepdims=True))
        out.append(_chance(weights, pooled))
    return np.concatenate(out) if out else np.zeros(0)


def _gradients(weights: Weights, texts: list[bytes], labels: np.ndarray) -> Weights:
    blocks, first = _blocks(texts)
    vectors, responses = _responses(weights, blocks, first)
    peak = np.stack([a + responses[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:], strict=True)])
    pooled = np.take_along_axis(responses, peak, axis=0)
    error = ((_chance(weights, pooled) - labels) / len(texts)).astype(np.float32)
    inner = error[:, None] * weights["mix"] * (pooled > 0)
    out = {"mix": pooled.T @ error, "bias": error.sum(keepdims=True), "shift": inner.sum(axis=0)}
    spread = np.zeros_like(weights["vectors"])
    for name, later in (("first", 0), ("second", 1)):
        place = np.minimum(peak + later, len(blocks) - 1)
        out[name] = np.einsum("nf,nfd->df", inner, vectors[place])
        back = (inner[:, :, None] * weights[name].T[None]).reshape(-1, DEPTH)
        np.add.at(spread, blocks[place].ravel(), back)
    spread[0] = 0
    out["vectors"] = spread
    return out


def train(texts: list[bytes], labels: list[int], updates: int = 900, batch: int = 32, seed: int = 7) -> Weights:
    """Fits the network by Adam on labelled texts, whole texts each time, in
    ``updates`` steps and at least one pass over all."""
    weights, rng = initial(seed), np.random.default_rng(seed)
    target = np.array(labels, dtype=np.float64)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    each = max(1, -(-len(texts) // batch))
    passes, step = -(-updates // each), 0
    for _ in range(passes if texts else 0):
        order = rng.permutation(len(texts))
        for at in range(0, len(texts), batch):
            chosen = order[at : at + batch]
            step += 1
            rate = 0.01 * (1 - step / (passes * each + 1))
            for k, g in _gradients(weights, [texts[i] for i in chosen], target[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                scale = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                weights[k] = (weights[k] - rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return weights


def held_out(id_column: str = "doc_id"):
    """True for the fifth of the rows whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Weights:
    """Trains on at most ``rows`` labelled rows, drawn by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. Rows held out,
    and labels that are null, are not used."""
    sample = labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    sample = sample.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).collect()
    return train([(r.text or "").encode() for r in found], [r.quality for r in found])


def score(docs: DataFrame, weights: Weights, text_column: str = "text") -> DataFrame:
    """Adds ``score``, the probability of good quality, from the text alone; an
    input column of that name is replaced. A null text scores as an empty one."""

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        return pd.Series(score_texts(weights, [(t or "").encode() for t in texts]), dtype="float64")

    return docs.withColumn("score", scored(F.col(text_column)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it passes at 0.3."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, load_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
