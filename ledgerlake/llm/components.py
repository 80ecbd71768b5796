"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Ties neighbours of each node to the smallest node around: the larger or the other ones."""
    directed = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = directed.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    around = directed.join(centre, "a")
    if large:
        tied = around.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = (around.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(centre.select("a", F.col("m").alias("b"))))
    return tied.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that an edge (a, b) names; the component is its smallest node.

    Alternates two steps that turn every component into a star around its smallest
    node, in a number of rounds that grows with the logarithm of its size. A node
    with very many neighbours is reduced where its edges lie before they are joined.
    Each round is written to the shared work area.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.filter("a <> b").select(larger, smaller).distinct(), "components")
    state = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
