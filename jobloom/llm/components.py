"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.session import materialize


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """pairs (u, v): join every v to the least of u and u's neighbours, at most one row for each v and u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b) but the roots; a root is the least node of its component.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the least neighbour it knows. The
    graph shrinks to stars in about as many rounds as the logarithm of its
    size. Only a count and a checksum of the links reach the driver.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _hang_on_least(large)
        links = materialize(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                small.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("u", "v"), 32))).first()
        if now == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
