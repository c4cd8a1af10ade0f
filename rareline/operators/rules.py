"""Combinations of properties in which an event concentrates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareline.sources.storage import materialize


def concentrated_rules(
    df: DataFrame,
    columns: Sequence[str],
    event: str,
    most_conditions: int = 3,
    least_share: float = 0.01,
    least_lift: float = 2,
) -> DataFrame:
    """Rules of one to ``most_conditions`` conditions ``column=value`` on different
    ``columns`` that cover at least ``least_share`` of the rows, and whose rate of
    rows with a true ``event`` is at least ``least_lift`` times that of all rows
    and higher than that of every rule made of some of the conditions.

    Returns ``rule, n_conditions, n_rows, n_events, event_rate, lift``. Null values
    read as 'NONE'. A longer rule is only counted if its beginning covers enough
    rows. For each set of columns at most 1 / ``least_share`` rules do, so the
    tables of rules stay small however many rows there are. Rates are compared as
    exact fractions."""
    conditions = F.array(*(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NONE"))) for c in columns))
    rows = df.select(conditions.alias("conditions"), F.coalesce(F.col(event), F.lit(False)).alias("event"))
    rows = materialize(rows, "conditions")
    total, events = rows.agg(F.count(F.lit(1)), F.count_if("event")).first()
    least_rows = max(1, math.ceil(Fraction(str(least_share)) * total))

    levels: list[DataFrame] = []
    matched = rows.select(F.array().cast("array<string>").alias("rule"), F.lit(0).alias("next"), "conditions", "event")
    for _ in range(most_conditions):
        if levels:
            matched = matched.join(F.broadcast(levels[-1].select("rule")), "rule", "left_semi")
        later = F.slice("conditions", F.col("next") + 1, F.lit(len(columns)))
        matched = matched.select("rule", "next", "conditions", "event", F.posexplode(later).alias("skipped", "condition"))
        matched = matched.select(
            F.array_append("rule", F.col("condition")).alias("rule"),
            (F.col("next") + F.col("skipped") + 1).alias("next"), "conditions", "event",
        )
        counts = matched.groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("event").alias("n_events"))
        levels.append(materialize(counts.where(F.col("n_rows") >= least_rows), "rules"))

    whole = lambda c: (F.col(c) if isinstance(c, str) else F.lit(c)).cast("decimal(19,0)")
    rules = reduce(DataFrame.unionByName, levels)
    lift = Fraction(str(least_lift))
    strong = rules.where(
        (F.col("n_events") > 0)
        & (whole("n_events") * whole(total * lift.denominator) >= whole("n_rows") * whole(events * lift.numerator))
    )
    picks = [p for n in range(1, most_conditions) for p in combinations(range(most_conditions), n)]
    parts = F.array(*(F.array(*(F.get("rule", F.lit(i)) for i in p)) for p in picks)) if picks else F.array().cast("array<array<string>>")
    inside = F.filter(parts, lambda p: ~F.exists(p, lambda c: c.isNull()) & (F.size(p) < F.size("rule")))
    shorter = rules.toDF("part", "part_rows", "part_events")
    compared = strong.select("rule", "n_rows", "n_events", F.explode(inside).alias("part")).join(shorter, "part")
    beaten = compared.where(whole("n_events") * whole("part_rows") <= whole("part_events") * whole("n_rows"))
    rate = F.col("n_events") / F.col("n_rows")
    return strong.join(beaten.select("rule").distinct(), "rule", "left_anti").select(
        F.concat_ws(" & ", "rule").alias("rule"),
        F.size("rule").alias("n_conditions"),
        "n_rows",
        "n_events",
        rate.alias("event_rate"),
        (rate / F.lit(events / total if events else 1.0)).alias("lift"),
    )
