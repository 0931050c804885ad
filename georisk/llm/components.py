"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georisk.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), where root is the component's smallest node.

    Alternating star contraction: in each pass every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. The
    passes needed grow with the logarithm of the longest path. Only edges are
    shuffled, and none of a node's neighbours are gathered in one row.
    """
    lowest = F.min("b").over(Window.partitionBy("a"))
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        # Two hashes stand for the set of edges; it is stable when they are.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        larger = both.select("a", "b", F.least("a", lowest).alias("low")).where("b > a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = larger.select("a", "b", lowest.alias("low"))
        edges = saved(smaller.select("a", F.col("low").alias("b"))
                      .union(smaller.where("b <> low").select("b", "low")).distinct())
