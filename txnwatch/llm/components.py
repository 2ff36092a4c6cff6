"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.session import shared_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links``, where a
    component is named by its smallest node. Nodes without links are absent; null
    ends, self-links and repeated links change nothing.

    Each step ties the larger neighbours of every node to its smallest neighbour,
    then the smaller ones, until nothing changes; the table never grows beyond
    one row per link and node, and a node with very many links is only ever
    aggregated with partial sums or joined.
    """
    shared_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is tied to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return (both.join(low, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are tied to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return (edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(low.select("u", "low")).where("u > v").distinct())
