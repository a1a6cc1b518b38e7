"""Connected components by alternating star contractions.

Every edge is kept as (larger id, smaller id). A *large star* step links each neighbor of a
vertex that is larger than it to the smallest vertex of its neighborhood; a *small star* step
does the same for the vertex and its smaller neighbors. Both keep components and shorten paths,
so a path of n vertices takes a number of rounds that grows with log n, not with n. At the end
every vertex points at the smallest id of its component.

Rounds are written to the shared work folder and read back, which keeps plans short and lets a
lost executor's work start from the last round; a round's files are deleted once the next is
written. The smallest neighbor of a vertex is a partial aggregate, and the joins that bring it
back read written tables on both sides, so adaptive execution can split a celebrity's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.skew import join_on_vertex
from triangulum.operators.triangles import Graph, triangles_per_vertex_of
from triangulum.session import Rounds


def component_labels(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for the endpoints of ``edges(a, b)``; component = smallest id.

    Repeated edges, either direction and self-loops are allowed. A row with a null endpoint
    is no edge and adds no vertex.
    """
    rounds = Rounds(edges.sparkSession, "components")
    pairs = rounds.keep(edges.where("a is not null and b is not null")
                        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    links = pairs.where("hi > lo")
    while True:
        both = F.inline(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
                                F.struct(F.col("lo").alias("u"), F.col("hi").alias("v"))))
        near = rounds.keep(links.select(both).groupBy("u").agg(F.min("v").alias("first"), F.count(F.lit(1)).alias("n")))
        rounds.drop_except(pairs, links, near)
        least = near.select("u", F.least("u", "first").alias("m"))
        # Done when every vertex either is the smallest of its neighborhood or has one neighbor only.
        if near.where("first < u and n > 1").isEmpty():
            break
        large = rounds.keep(links.select(F.col("lo").alias("u"), F.col("hi").alias("v")).join(least, "u")
                            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = rounds.keep(large.groupBy("hi").agg(F.min("lo").alias("m")))
        small = large.join(least, "hi").select(F.inline(F.array(
            F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))))
        links = rounds.keep(small.where("hi > lo").distinct())
    alone = pairs.where("hi = lo").select(F.col("hi").alias("u")).join(least, "u", "left_anti")
    return least.union(alone.select("u", "u")).toDF("vertex", "component")


def connected_components(g: Graph) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``g``, those without edges included."""
    return component_labels(g.pairs)


def component_triangles(g: Graph, components: DataFrame) -> DataFrame:
    """Per component: ``vertices``, ``edges`` inside it and ``triangles`` inside it."""
    comp = components.select("vertex", "component")
    vertices = comp.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    edges = (join_on_vertex(g.edges, "a", comp, g.hot).groupBy("component")
             .agg(F.count(F.lit(1)).alias("edges")))
    tri = (triangles_per_vertex_of(g).join(comp, "vertex").groupBy("component")
           .agg((F.sum("triangles") / 3).cast("bigint").alias("triangles")))
    return (vertices.join(edges, "component", "left").join(tri, "component", "left")
            .select("component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
