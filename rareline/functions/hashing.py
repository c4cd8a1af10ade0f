"""Repeatable pseudo-random numbers derived from a key.

``uniform(seed, key)`` is the first 8 hex digits of ``md5('<seed>:<key>')``
read as an integer and divided by 2^32, a value in [0, 1). Unlike
``randomSplit`` or ``sampleBy`` it does not depend on partitioning or on task
retries, so a split or sample is the same on every run and every cluster, and
rows sharing a key always move together. Use a different seed for each
purpose (splitting, sampling, folds) so the draws do not correlate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: str | Column, key: str | Column) -> Column:
    """Repeatable uniform value in [0, 1) for ``key`` under ``seed``.

    ``seed`` is a literal text or a string column; ``key`` a column or its name.
    A null key gives null, so callers must reject null keys first.
    """
    seed_col = F.lit(seed) if isinstance(seed, str) else seed
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(seed_col, F.lit(":"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)
