"""Joins that attach records to their owners while keeping every record.

Both joins here preserve the right-hand (record) side. Records whose key is
null can never match, yet a plain hash join would send all of them to one
partition (null keys hash alike): with a few percent of null keys that task
becomes the straggler. So both sides join on one struct key
``(any_key_null, salt, key1, ..., keyN)``: owners always carry
``(false, 0, keys)``; records with all keys present carry ``(false, 0,
keys)`` too and match as usual, while records with a null key carry
``(true, 1..buckets, ...)`` spread by a hash of the row -- they scatter over
partitions and never match, coming out with null owner columns as an outer
join requires. (A separate salt column would not do: the owners' constant
salt is folded away by the optimizer and drops out of the shuffle keys.)
Skewed non-null keys (one owner with very many records) are split by
adaptive query execution's skew-join handling, which may split the
preserved side of an outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_SALT_BUCKETS = 1024


def drop_overlap(left: DataFrame, right: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Removes from ``right`` the columns that ``left`` also has, except
    ``keep`` (the join keys): after the join the left value wins."""
    shared = [c for c in right.columns if c in left.columns and c not in keep]
    return right.drop(*shared)


def _any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(f"`{c}`").isNull()
    return out


def right_join_on_pairs(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    null_salt_buckets: int = NULL_KEY_SALT_BUCKETS,
) -> DataFrame:
    """Keeps every ``right`` row (copies included) and attaches the ``left``
    row whose keys equal it on every (left_col, right_col) pair; a null in
    any pair prevents a match, and duplicate left keys multiply rows.

    Output columns: for a pair with the same name on both sides, one column
    with the right row's value, placed first; then the left columns in
    stored order; then the right columns in stored order. Names never repeat:
    right columns that collide with a left column must be dropped first
    (see :func:`drop_overlap`).
    """
    same = [lc for lc, rc in pairs if lc == rc]
    clash = [c for c in right.columns if c in left.columns and c not in same]
    if clash:
        raise ValueError(f"columns on both sides: {clash}; drop them from one side first")
    left_keys = [lc for lc, _ in pairs]
    right_keys = [rc for _, rc in pairs]
    right_types = {f.name: f.dataType for f in right.schema.fields}
    # Owners with a null key can never match a record: leave them out.
    owners = left.where(~_any_null(left_keys))
    owner_key = F.struct(
        F.lit(False).alias("n"),
        F.lit(0).alias("s"),
        *[F.col(f"`{lc}`").cast(right_types[rc]).alias(f"k{i}") for i, (lc, rc) in enumerate(pairs)],
    )
    missing = _any_null(right_keys)
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in right.columns]), F.lit(null_salt_buckets)) + 1
    record_key = F.struct(
        missing.alias("n"),
        F.when(missing, spread).otherwise(F.lit(0)).cast("int").alias("s"),
        *[F.col(f"`{rc}`").alias(f"k{i}") for i, rc in enumerate(right_keys)],
    )
    lhs = owners.withColumn("_jk", owner_key).alias("_l")
    rhs = right.withColumn("_jk", record_key).alias("_r")
    joined = lhs.join(rhs, F.col("_l._jk") == F.col("_r._jk"), "right")
    cols = [F.col(f"_r.`{c}`").alias(c) for c in same]
    cols += [F.col(f"_l.`{c}`").alias(c) for c in left.columns if c not in same]
    cols += [F.col(f"_r.`{c}`").alias(c) for c in right.columns if c not in same]
    return joined.select(*cols)


def right_join(left: DataFrame, right: DataFrame, key: str, null_salt_buckets: int = NULL_KEY_SALT_BUCKETS) -> DataFrame:
    """Right outer equi-join on one same-named ``key``; see
    :func:`right_join_on_pairs`."""
    return right_join_on_pairs(left, right, [(key, key)], null_salt_buckets)


def unmatched(records: DataFrame, owners: DataFrame, key: str, null_salt_buckets: int = NULL_KEY_SALT_BUCKETS) -> DataFrame:
    """Records whose ``key`` is null or matches no owner (left anti join;
    null keys never match). Null-key records are spread by the same struct
    key as in :func:`right_join_on_pairs` instead of meeting in one task."""
    owner_keys = owners.where(F.col(key).isNotNull()).select(
        F.struct(F.lit(False).alias("n"), F.lit(0).alias("s"), F.col(key).alias("k0")).alias("_jk")
    ).distinct()
    missing = F.col(key).isNull()
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in records.columns]), F.lit(null_salt_buckets)) + 1
    tagged = records.withColumn(
        "_jk", F.struct(missing.alias("n"), F.when(missing, spread).otherwise(F.lit(0)).cast("int").alias("s"), F.col(key).alias("k0"))
    )
    return tagged.join(owner_keys, "_jk", "left_anti").drop("_jk")
