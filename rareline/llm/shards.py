"""Documents dealt into shards, and parcels of numbers sent between them.

Operators that look for repeats across documents work shard by shard. What a
shard knows about a key goes to the key's bucket, and the bucket answers the
shards. A parcel holds all numbers that one shard has for one bucket (or the
reverse) as packed arrays, each key once, so a key that every document holds
costs a bucket one entry per shard rather than one per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text per shard; a shard's documents are in memory together.
SHARD_BYTES = 4_000_000
#: Partitions that shards are dealt into at most; each then holds several, one after the other.
MOST_PARTITIONS = 20_000


def dealt(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """The documents as (shard, id, text), each shard inside one partition, and
    the number of shards."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil((size + 1) / SHARD_BYTES)
    shard = F.pmod(F.xxhash64("id", "text"), F.lit(count)).cast("int")
    return docs.select(shard.alias("shard"), "id", "text").repartition(min(count, MOST_PARTITIONS), "shard"), count


def parcels(dest: np.ndarray, source: int, **columns: np.ndarray) -> pa.Table:
    """One row per destination with its part of every column as packed bytes."""
    order = np.argsort(dest, kind="stable")
    dest = dest[order]
    cuts = np.flatnonzero(np.diff(dest, prepend=-1, append=-1)) if len(dest) else np.zeros(1, dtype=np.int64)
    out = {
        "dest": pa.array(dest[cuts[:-1]].astype(np.int32)),
        "source": pa.array(np.full(len(cuts) - 1, source, dtype=np.int32)),
    }
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    return pa.table(out)


def parcel_schema(*columns: str) -> str:
    return ", ".join(["dest int", "source int", *(f"{c} binary" for c in columns)])


def opened(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """A packed column of all parcels in a row."""
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=dtype)


def sources(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """The sender of each entry of packed column ``name``."""
    width = np.dtype(dtype).itemsize
    return np.repeat(table["source"].to_numpy(), [len(x) // width for x in table[name].to_pylist()])


def texts_of(table: pa.Table) -> list[bytes]:
    """UTF-8 bytes of the texts; a null is empty."""
    return [x or b"" for x in table["text"].cast(pa.binary()).to_pylist()]
