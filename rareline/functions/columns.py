"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: str | Column) -> Column:
    """Text trimmed of surrounding spaces and upper-cased (category labels
    that arrive in mixed case or padded)."""
    return F.upper(F.trim(_col(c)))


def equality_flag(left: str | Column, right: str | Column) -> Column:
    """1 when both sides are non-null and exactly equal (case, spaces and
    Unicode form count), else 0; a null on either side gives 0."""
    return F.when(_col(left) == _col(right), F.lit(1)).otherwise(F.lit(0))


def presence_flag(c: str | Column) -> Column:
    """0 where the value is null, 1 for any other value (empty text too)."""
    return _col(c).isNotNull().cast("int")


def numeric_or_zero(c: str | Column) -> Column:
    """The value as double, with null and NaN read as 0.0."""
    v = _col(c).cast("double")
    return F.nanvl(F.coalesce(v, F.lit(0.0)), F.lit(0.0))


def completed_years(birth: str | Column, on: dt.date) -> Column:
    """Whole years completed between ``birth`` and the date ``on``."""
    b = _col(birth)
    before_birthday = (F.month(b) > on.month) | ((F.month(b) == on.month) & (F.dayofmonth(b) > on.day))
    return F.lit(on.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0."""
    d = _col(denominator).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d)
