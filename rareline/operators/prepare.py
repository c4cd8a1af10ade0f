"""Projections, casts, fills and filters used while cleaning a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rareline.functions.columns import equality_flag, presence_flag


def drop_columns(df: DataFrame, names: Sequence[str], ignore_case: bool = True, strict: bool = False) -> DataFrame:
    """Drops the named columns, keeping the others in stored order. Names
    absent from the table are ignored unless ``strict``; matching ignores
    case by default."""
    norm = (lambda s: s.lower()) if ignore_case else (lambda s: s)
    wanted = {norm(n) for n in names}
    present = {norm(c) for c in df.columns}
    if strict:
        missing = sorted(wanted - present)
        if missing:
            raise ValueError(f"denylisted columns not in the table: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if norm(c) not in wanted])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Projects the named columns in the given order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def cast_columns(df: DataFrame, types: dict[str, str], safe: bool = False) -> DataFrame:
    """Casts the named columns to the given types. With ``safe`` a value
    that does not convert becomes null instead of failing the job (ANSI
    casts raise on bad input)."""
    def cast(c: str, t: str):
        return F.col(f"`{c}`").try_cast(t) if safe else F.col(f"`{c}`").cast(t)

    return df.select(*[cast(c, types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given (then a per-partition
    top-n merge, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def stack_tagged(frames: Sequence[DataFrame], tag: str = "g_id") -> DataFrame:
    """Stacks frames vertically (matched by column name) and tags each row
    with the position of its frame, 0..k-1."""
    tagged = [f.withColumn(tag, F.lit(i)) for i, f in enumerate(frames)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f)
    return out


def fill_missing(df: DataFrame, number: float = 0, text: str = "NONE") -> DataFrame:
    """Numeric null and NaN become ``number``; text null becomes ``text``.
    Empty text, dates, timestamps and booleans are left as they are."""
    numeric = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))
    ]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    out = df.fillna(number, subset=numeric) if numeric else df
    return out.fillna(text, subset=strings) if strings else out


def date_text(c: str, fmt: str = "yyyy-MM-dd"):
    """A date or timestamp column rendered as text; null stays null."""
    return F.date_format(F.col(c), fmt)


def coded_label(c: str, positive: str = "Y", negative: str = "N"):
    """1 for ``positive``, 0 for ``negative``, null for null or anything else."""
    return F.when(F.col(c) == positive, F.lit(1)).when(F.col(c) == negative, F.lit(0)).cast("int")


def with_equality_flag(df: DataFrame, left: str, right: str, out: str) -> DataFrame:
    return df.withColumn(out, equality_flag(left, right))


def with_presence_label(df: DataFrame, source: str, out: str, drop_source: bool = True) -> DataFrame:
    """``out`` = 1 where ``source`` is not null (any value, empty text too),
    else 0; the source column is dropped by default."""
    labelled = df.withColumn(out, presence_flag(source))
    return labelled.drop(source) if drop_source else labelled


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    return df.where(F.col(label) == value)


def filter_nulls(df: DataFrame, column: str, is_null: bool = True) -> DataFrame:
    return df.where(F.col(column).isNull() if is_null else F.col(column).isNotNull())


def mismatch_audit(df: DataFrame, left: str, right: str, keep: Sequence[str], flag: str = "flag") -> DataFrame:
    """Rows whose ``left`` and ``right`` values are not exactly equal -- a
    null on either side counts as a mismatch -- with the ``keep`` columns,
    both values and the 0 flag."""
    flagged = filter_class(with_equality_flag(df, left, right, flag), flag, 0)
    return select_columns(flagged, [*keep, left, right, flag])
