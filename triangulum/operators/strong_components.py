"""Strongly connected components of a directed graph.

Each pass gives every vertex the strongest vertex that reaches it. Where two ends of an edge differ in that, they
can't be in one component, so the edge goes. Among the rest, a vertex is in the component of its strongest
vertex if it reaches that one as well. These components are complete; the next pass works on what is left.

The strongest vertex that reaches another is found by steps along edges and jumps: whatever reaches the vertex
found so far reaches this one, too. Long chains would still take many steps, so they get extra edges over 2, 4, 8 and
more vertices first, which change nothing about who reaches whom. Vertices with many edges both in and out are
strong, which puts the large core of a follow graph into the first pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.edges import distinct_edges
from triangulum.session import Rounds

HASH_BITS = 31


def strongest_reaching(edges: DataFrame, strength: DataFrame, rounds: Rounds, keep: tuple[DataFrame, ...] = ()) -> DataFrame:
    """``(vertex, best)``: the greatest value of ``strength`` among the vertices with a path along ``edges(src, dst)`` to each vertex.

    ``strength`` has ``(vertex, best)`` where ``best`` is a struct that ends with ``id``, the vertex itself. ``keep`` are
    tables that ``rounds`` must not delete.
    """
    state = strength
    while True:
        arrived = (edges.join(state.toDF("src", "best"), "src").select(F.col("dst").alias("vertex"), "best", F.lit(None).alias("own"))
                   .unionAll(state.select("vertex", "best", F.col("best").alias("own")))
                   .groupBy("vertex").agg(F.max("best").alias("best"), F.max("own").alias("own")))
        further = state.select(F.col("vertex").alias("via"), F.col("best").alias("further"))
        jumped = arrived.join(further, F.col("best.id") == F.col("via")).select(
            "vertex", F.greatest("best", "further").alias("best"), "own")
        jumped = rounds.keep(jumped.withColumn("changed", F.col("best") > F.col("own")).drop("own"))
        state = jumped.drop("changed")
        rounds.drop_except(jumped, strength, edges, *keep)
        if jumped.where("changed").isEmpty():
            return jumped


def chain_edges(edges: DataFrame, src: str, dst: str, rounds: Rounds) -> DataFrame | None:
    """Edges over 2, 4, 8 and more vertices along chains: where each vertex on the way has one edge from ``src`` to ``dst``."""
    step = rounds.keep(edges.groupBy(F.col(src).alias("v")).agg(F.min(dst).alias("w"), F.count(F.lit(1)).alias("n"))
                       .where("n = 1").select("v", "w"))
    found, span, chained = None, 1, step.count()
    while span < chained:
        step = rounds.keep(step.join(step.toDF("w", "further"), "w").where("v != further").select("v", F.col("further").alias("w")))
        if step.isEmpty():
            break
        longer = step.toDF(src, dst).select("src", "dst")
        found, span = longer if found is None else found.unionAll(longer), 2 * span
    return found


def with_core_edges(edges: DataFrame) -> DataFrame:
    """``edges`` without those at vertices that have no way in or no way out: these are on no cycle."""
    return (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))


def strength_of(edges: DataFrame) -> DataFrame:
    """Vertices on ``edges`` by the smaller of their numbers of edges in and out, ties in random order."""
    ends = F.inline(F.array(F.struct(F.col("src").alias("vertex"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                            F.struct(F.col("dst").alias("vertex"), F.lit(0).alias("out"), F.lit(1).alias("into"))))
    power = F.least(F.sum("out"), F.sum("into"))
    tie = F.xxhash64("vertex").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    return edges.select(ends).groupBy("vertex").agg(power.alias("power")).select(
        "vertex", F.struct("power", tie.alias("tie"), F.col("vertex").alias("id")).alias("best"))


def strongly_connected_components(follows: DataFrame) -> DataFrame:
    """``(vertex, component)``: the smallest id among the vertices that each vertex reaches and that reach it, itself included.

    Paths lead from ``src`` to ``dst``. Rows with a null end are no edges; repeats count once.
    """
    rounds = Rounds(follows.sparkSession, "strong-components")
    follows = rounds.keep(distinct_edges(follows))
    found = []
    edges = rounds.keep(with_core_edges(follows.where("src != dst")))
    for more in [chain_edges(edges, "src", "dst", rounds), chain_edges(edges, "dst", "src", rounds)]:
        edges = edges if more is None else edges.unionAll(more)
    edges = rounds.keep(edges.distinct())
    rounds.drop_except(edges, follows)
    while not edges.isEmpty():
        strength = rounds.keep(strength_of(edges))
        forward = strongest_reaching(edges, strength, rounds, (follows, *found))
        group = forward.select("vertex", F.col("best.id").alias("group"))
        inside = rounds.keep(edges.join(group.toDF("src", "group"), "src")
                             .join(group.toDF("dst", "other"), "dst").where("group = other").select("src", "dst"))
        back = strongest_reaching(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), strength, rounds,
                                  (follows, forward, inside, *found))
        done = rounds.keep(group.join(back.select("vertex", F.col("best.id").alias("reached")), "vertex")
                           .where("group = reached").select("vertex", "group"))
        found.append(done)
        left = inside.join(done.select(F.col("vertex").alias("src")), "src", "left_anti").join(
            done.select(F.col("vertex").alias("dst")), "dst", "left_anti")
        edges = rounds.keep(with_core_edges(left.select("src", "dst")))
        rounds.drop_except(edges, follows, *found)
    vertices = follows.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    if not found:
        return vertices.select("vertex", F.col("vertex").alias("component"))
    members = found[0]
    for more in found[1:]:
        members = members.unionAll(more)
    smallest = members.groupBy("group").agg(F.min("vertex").alias("component"))
    return vertices.join(members.join(smallest, "group"), "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"))
