"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareline.sources.storage import materialize


def _hooked(links: DataFrame, larger: bool) -> DataFrame:
    """Links every node's neighbours (the larger ones, or the smaller ones and
    the node itself) to the least of them and the node."""
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = sides.groupBy("a").agg(F.min("b").alias("low"))
    hooked = sides.join(least, "a").where(F.col("b") > F.col("a") if larger else F.col("b") > F.col("low"))
    hooked = hooked.select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
    return hooked if larger else hooked.unionByName(least.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Labels every node of the links (a, b) with the smallest node it reaches.

    Returns (node, root), roots included. Links to oneself and repeats are
    harmless. Each round hooks neighbours to the smallest node in sight, so the
    number of rounds follows the logarithm of the longest chain; no node's
    neighbours are gathered in one place.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = materialize(_hooked(_hooked(links, True).distinct(), False).distinct(), "components")
        # Done when every node has one link, to a root that has none.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
