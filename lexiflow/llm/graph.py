"""Connected components of a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; returns ``node, component``.
    Each pass merges every node with the first of its neighbours, twice, and
    keeps only the links between what is left, so links shrink fast whatever
    the length of a chain. What comes first changes with each pass; a fixed
    order would only shift a chain along. Nothing passes through the driver."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a <> b").distinct(), "links")
    draw, merges = random.Random(0), []
    while not edges.isEmpty():
        order = F.lit(draw.getrandbits(64) - (1 << 63))
        first = F.least(F.min(F.col("b").bitwiseXOR(order)), F.col("a").bitwiseXOR(order)).bitwiseXOR(order)
        once = edges.groupBy("a").agg(first.alias("next"))
        twice = once.join(once.select(F.col("a").alias("next"), F.col("next").alias("to")), "next").select("a", "to")
        merges.append(stored(twice, "merges"))
        ends = merges[-1].select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        left = edges.join(merges[-1], "a").join(ends, "b").where("to <> to_b")
        edges = stored(left.select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges.pop()
    while merges:
        later = found.select(F.col("a").alias("to"), F.col("to").alias("end"))
        found = merges.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    found = stored(found, "merged")
    smallest = found.groupBy("to").agg(F.min("a").alias("component"))
    return stored(found.join(smallest, "to").select(F.col("a").alias("node"), "component"), "components")
