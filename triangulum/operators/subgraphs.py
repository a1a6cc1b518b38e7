"""Triangle counts of parts of the follow graph: by account attribute, by time, by component.

Vertex attributes are attached to the distinct edge pairs, not to raw rows, and through
:func:`join_on_vertex`, so a celebrity endpoint never sends its rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triangulum.functions.times import utc_date
from triangulum.operators.metrics import one_row
from triangulum.operators.skew import join_on_vertex
from triangulum.operators.triangles import Graph, attributed_triangles, triangles_per_vertex_of


def pairs_with(g: Graph, values: DataFrame, name: str) -> DataFrame:
    """``g.pairs`` plus ``{name}_a`` and ``{name}_b``: the value of each endpoint (or null).

    ``values`` is ``(vertex, value)``, at most one row per vertex.
    """
    t = values.select("vertex", F.col("value"))
    x = join_on_vertex(g.pairs, "a", t.withColumnRenamed("value", f"{name}_a"), g.hot, "left")
    return join_on_vertex(x, "b", t.withColumnRenamed("value", f"{name}_b"), g.hot, "left")


def induced_count(follows: DataFrame, keep: DataFrame) -> DataFrame:
    """Size and triangle count of the graph induced by the vertices listed in ``keep``.

    One row: ``vertices``, ``edges``, ``triangles``.
    """
    g = Graph.from_follows(follows)
    flags = keep.select("vertex").distinct().select("vertex", F.lit(True).alias("value"))
    x = pairs_with(g, flags, "keep").where(F.col("keep_a") & F.col("keep_b")).select("a", "b")
    sub = Graph(x)
    sizes = sub.profile.agg(F.count(F.lit(1)).alias("vertices"),
                            (F.coalesce(F.sum("simple_degree"), F.lit(0)) / 2).cast("bigint").alias("edges"))
    return one_row(sizes, sub.count()).select("vertices", "edges", "triangles")


def triangles_by_group(follows: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group: members and triangles whose three vertices all belong to that group.

    ``groups`` is ``(vertex, group)`` with at most one group per vertex. Only edges inside
    a group are kept, so every triangle left is inside one group; per-vertex counts are
    summed per group and divided by three.
    """
    g = Graph.from_follows(follows)
    x = (pairs_with(g, groups.select("vertex", F.col("group").alias("value")), "g")
         .where(F.col("g_a") == F.col("g_b")).select("a", "b"))
    per_vertex = triangles_per_vertex_of(Graph(x))
    tri = (per_vertex.join(groups, "vertex").groupBy("group")
           .agg((F.sum("triangles") / 3).cast("bigint").alias("triangles")))
    members = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    return (members.join(tri, "group", "left")
            .select("group", "members", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def triangles_by_year(follows: DataFrame) -> DataFrame:
    """``(year, edges, triangles)`` of the graph as of the end of each year.

    A pair counts from its earliest row; a triangle exists from the year its last edge
    appeared. Counts per first year are summed cumulatively over the (few) years.
    """
    kept = follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    first = (kept.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.year(utc_date(F.min("followed_at"))).alias("x")))
    g = Graph.from_edges(first.select("a", "b"))
    t = attributed_triangles(g, first).select(F.greatest("x_uv", "x_uw", "x_vw").alias("year"))
    new_tri = t.groupBy("year").agg(F.count(F.lit(1)).alias("n_tri"))
    new_edges = first.groupBy(F.col("x").alias("year")).agg(F.count(F.lit(1)).alias("n_edges"))
    span = follows.agg(F.year(utc_date(F.min("followed_at"))).alias("lo"), F.year(utc_date(F.max("followed_at"))).alias("hi"))
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    per_year = years.join(new_edges, "year", "left").join(new_tri, "year", "left")
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        F.sum(F.coalesce("n_edges", F.lit(0))).over(upto).cast("bigint").alias("edges"),
        F.sum(F.coalesce("n_tri", F.lit(0))).over(upto).cast("bigint").alias("triangles"))
