"""Groups of documents that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import stored


def _directed(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node and group for every node of ``links`` (a, b); group is the smallest node.

    Alternates two steps until every group is a star around its smallest node:
    each node hands its larger neighbours to its smallest one, then its smaller
    neighbours.  Minima are combined before the shuffle and links never
    multiply, so a node with very many links stays cheap.  Every step is stored
    in the shared folder."""
    edges = stored(_directed(links), "links")
    while not is_star(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a")
        edges = stored(_directed(larger.select(F.col("far").alias("a"), F.col("low").alias("b"))), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_directed(smaller.union(least.select("a", F.col("low").alias("b")))), "links")
    centers = edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).union(centers)


def is_star(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()
