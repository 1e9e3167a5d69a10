"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.texts import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b): the root is the smallest node it is connected to.

    Alternates two steps until nothing changes: each node ties its larger neighbours to its
    smallest one, then ties all smaller neighbours to it. Neighbourhoods are only aggregated and
    joined, never gathered, and each round is written to the shared folder. Loops and repeated
    edges do no harm; a node without another neighbour is its own root.
    """
    edges = written(edges.select("a", "b"), "graph-input")  # read twice below
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    nodes, stars = written(nodes, "graph-nodes"), written(stars, "graph-edges")
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(least, "a")
        stars = written(tied.select("a", F.col("low").alias("b")).union(tied.where("b != low").select("b", "low")).distinct(),
                        "graph-edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
