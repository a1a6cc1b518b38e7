"""Counting triangles in many separate graphs at once, such as one per uploaded file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.numbering import number_keys
from triangulum.operators.triangles import Graph
from triangulum.session import materialize


def triangles_per_graph(edges: DataFrame, graph: str) -> DataFrame:
    """``(<graph>, edges, triangles)`` for every graph with an edge between two different ids.

    ``edges`` holds rows ``(<graph>, src, dst)``; direction and repeats are ignored. The same id in
    two graphs is two vertices: each pair of graph and id gets a number of its own, so all graphs
    are counted in one pass as parts of one large graph, whatever their number and sizes.
    """
    pairs = materialize(edges.where("src != dst").select(
        F.col(graph).alias("g"), F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
    vertices = materialize(number_keys(pairs.select("g", F.explode(F.array("a", "b")).alias("id")), "g", "id"), "vertices")
    low = vertices.select("g", F.col("id").alias("a"), F.col("number").alias("low"))
    high = vertices.select("g", F.col("id").alias("b"), F.col("number").alias("high"))
    # Numbers ascend with the ids of a graph, so a pair stays in order.
    numbered = materialize(pairs.join(low, ["g", "a"]).join(high, ["g", "b"])
                           .select(F.col("low").alias("a"), F.col("high").alias("b")), "numbered-pairs")
    per_apex = (Graph.from_edges(numbered).candidates().groupBy(F.col("src").alias("number"))
                .agg(F.sum(F.size("common")).alias("n")))
    triangles = per_apex.join(vertices, "number").groupBy("g").agg(F.sum("n").alias("n"))
    return (pairs.groupBy("g").agg(F.count(F.lit(1)).alias("edges")).join(triangles, "g", "left")
            .select(F.col("g").alias(graph), "edges", F.coalesce("n", F.lit(0)).cast("bigint").alias("triangles")))
