"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rareline.llm import rolling

#: Bytes of text that one step of array work takes at once.
STEP_BYTES = 2_000_000


def row_key(id_column: str, text_column: str) -> Column:
    """Names a row by its id and text, so that rows sharing an id stay apart.
    Nulls compare as equal inside the struct."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text"))


def steps(texts: list[bytes], limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes, one text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row, and the place of each text's
    first word (with one more entry for the end)."""
    data = b"\n".join(texts)
    start, end = rolling.words(data)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return rolling.word_hashes(data, start, end), np.searchsorted(start, offsets)
