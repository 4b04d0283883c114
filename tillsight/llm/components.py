"""Connected components of a graph of any size, from its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.store import cut_lineage


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them: the larger ones (large) or the others.

    links: u > v, one row per link. The number of links never grows.
    """
    ends = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else links
    least = ends.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    joined = ends.join(least, F.col("u") == F.col("_u"))
    if large:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    own = least.select(F.col("_u").alias("u"), F.col("m").alias("v"))
    return joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own).distinct()


def contract(links: DataFrame, rounds: int = 1) -> DataFrame:
    """Links (a, b), a the smaller, with the same components as the given ones and shorter paths."""
    now = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    for _ in range(rounds):
        now = _stars(_stars(now, large=True), large=False)
    return cut_lineage(now.select(F.col("v").alias("a"), F.col("u").alias("b")))


def labels(links: DataFrame) -> DataFrame:
    """node and component: for each node of contracted links, a node it belongs together with, mostly the smallest."""
    ends = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return ends.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b).

    Alternates large and small stars until each component is one star; the rounds needed grow with the logarithm
    of the longest path.
    """
    while True:
        links = contract(links)
        ends = links.select(F.col("a").alias("node"), F.lit(0).alias("below")).unionByName(links.select(F.col("b").alias("node"), F.lit(1).alias("below")))
        roles = ends.groupBy("node").agg(F.sum("below").alias("centres"), F.count("below").alias("ends"))
        if roles.where("centres > 0 and ends > 1").isEmpty():  # every node is a centre or hangs on just one
            return labels(links)
