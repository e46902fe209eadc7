"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in that node's neighbourhood."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    smaller = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``links`` has comparable columns a and b; return (a, b) with b the smallest node that a reaches.

    Nodes that are the smallest of their component, and nodes without links,
    have no row. Alternating large-star and small-star steps end in a star per
    component after a number of steps that grows with the logarithm of its
    size. Each step is two aggregations that combine inside tasks and two joins;
    its links are written to the shared folder, which cuts the lineage, and only
    a count and a checksum reach the driver.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links
        seen = now
        links = materialize(_to_star(_to_smallest(links).where("a <> b").distinct()).distinct(), "links")
