"""What was known before a moment, and what happened next, per key.

Rows are first reduced to one per key and moment, with map-side combine, and
windows then run over stretches of time rather than over a key's whole history.
A key that holds a large share of all rows thus becomes many small groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earlier_totals(
    rows: DataFrame, keys: Sequence[str], moment: str, totals: Mapping[str, Column], stretch: int = 168
) -> DataFrame:
    """Sums over all earlier rows of the same key, at each moment the key has.

    ``totals`` names aggregates that add up (sums and counts). Returns ``keys``,
    ``moment`` and the totals over rows with a smaller ``moment``, 0 without any.
    Sums run inside stretches of ``stretch`` moments; the sums of whole earlier
    stretches are added to them. Rows with a null key or moment are left out.
    """
    keys, names = list(keys), list(totals)
    rows = rows.dropna(subset=[*keys, moment])
    points = rows.groupBy(*keys, moment).agg(*(total.alias(name) for name, total in totals.items()))
    points = points.withColumn("_stretch", F.floor(F.col(moment) / stretch))
    until_now = Window.unboundedPreceding, -1
    before = lambda name, window: F.coalesce(F.sum(name).over(window.rowsBetween(*until_now)), F.lit(0))

    whole = points.groupBy(*keys, "_stretch").agg(*(F.sum(name).alias(name) for name in names))
    stretches = Window.partitionBy(*keys).orderBy("_stretch")
    offsets = whole.select(*keys, "_stretch", *(before(name, stretches).alias(f"_{name}") for name in names))
    inside = Window.partitionBy(*keys, "_stretch").orderBy(moment)
    points = points.select(*keys, moment, "_stretch", *(before(name, inside).alias(name) for name in names))
    joined = points.join(offsets, [*keys, "_stretch"])
    return joined.select(*keys, moment, *((F.col(name) + F.col(f"_{name}")).alias(name) for name in names))


def next_within(moments: DataFrame, events: DataFrame, key: str, moment: str, reach: int, first: Sequence[str]) -> DataFrame:
    """For each (key, moment) of ``moments``, the key's next row of ``events``
    that is 1 to ``reach`` moments later.

    Of several events at one moment the least by ``first`` counts; the events'
    other columns come with it. Returns ``key``, ``moment`` and ``next``, a
    struct of the event with its ``moment``; moments without a next event are
    left out. Null keys never match. Time is cut into stretches of ``reach``
    moments, and an event is put before its own and the previous stretch, so no
    task pairs all events of a key.
    """
    ordered = [moment, *first, *(c for c in events.columns if c not in {key, moment, *first})]
    events = events.dropna(subset=[key, moment]).groupBy(key, moment).agg(F.min(F.struct(*ordered)).alias("next"))
    own = F.floor(F.col(moment) / reach)
    seen = events.select(key, moment, F.explode(F.array(own, own - 1)).alias("_stretch"), "next", F.lit(False).alias("_asks"))
    asking = moments.dropna(subset=[key, moment]).select(key, moment).distinct()
    asking = asking.select(key, moment, own.alias("_stretch"), F.lit(None).cast(events.schema["next"].dataType).alias("next"), F.lit(True).alias("_asks"))
    ahead = Window.partitionBy(key, "_stretch").orderBy(moment).rangeBetween(1, reach)
    found = asking.unionByName(seen).withColumn("next", F.first("next", ignorenulls=True).over(ahead))
    return found.where("_asks and next is not null").select(key, moment, "next")
