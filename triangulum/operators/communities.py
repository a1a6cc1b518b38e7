"""Communities: groups of accounts with many edges inside and few between them.

Vertices move to the neighboring community that raises the modularity most. They move in random halves, so that
neighbors don't merely swap places. Once few move, each community becomes one vertex, with the edges between
communities as weighted edges, and the moves start again among these. The grouping with the best modularity wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.skew import hot_vertices, join_on_vertex
from triangulum.operators.triangles import Graph
from triangulum.session import Rounds

SETTLED = 0.01  # share of vertices below which a level's moves end
LEAST_GAIN = 1e-4
MOST_ROUNDS = 12  # a level's moves need not settle: the next level goes on from where they stand


def move_vertices(edges: DataFrame, vertices: DataFrame, total: int, rounds: Rounds, keep: tuple[DataFrame, ...]) -> DataFrame:
    """``(vertex, community, degree)`` after moves that raise the modularity, each vertex alone at first.

    ``edges(a, b, weight)`` hold each pair once, ``vertices(vertex, degree)`` count the ends of all edges, those
    inside a vertex included; ``total`` is the weight of the whole graph.
    """
    ways = rounds.keep(edges.where("a != b").select(F.inline(F.array(
        F.struct(F.col("a").alias("vertex"), F.col("b").alias("other"), "weight"),
        F.struct(F.col("b").alias("vertex"), F.col("a").alias("other"), "weight")))))
    hot = rounds.keep(hot_vertices(vertices))
    n, state = vertices.count(), rounds.keep(vertices.select("vertex", F.col("vertex").alias("community"), "degree"))
    for turn in range(MOST_ROUNDS):
        sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
        placed = rounds.keep(state.join(sizes, "community").select("vertex", "community", "degree", "size"))
        toward = (join_on_vertex(ways, "other", placed.select("vertex", "community", "size"), hot).groupBy("vertex", "community", "size")
                  .agg(F.sum("weight").alias("links")))
        own = placed.select("vertex", F.col("community").alias("own"), "degree", (F.col("size") - F.col("degree")).alias("own_size"))
        # What a community offers: the edges to it beyond those expected from its size.
        home = F.col("community") == F.col("own")
        offer = F.col("links") - F.col("degree") * F.when(home, F.col("own_size")).otherwise(F.col("size")) / (2.0 * total)
        offers = toward.join(own, "vertex").select("vertex", "community", home.alias("home"), offer.alias("offer"), "own", "degree", "own_size")
        best = offers.groupBy("vertex", "own", "degree", "own_size").agg(
            F.max(F.when(~F.col("home"), F.struct("offer", "community"))).alias("best"), F.max(F.when(F.col("home"), F.col("offer"))).alias("stay"))
        stay = F.coalesce("stay", -F.col("degree") * F.col("own_size") / (2.0 * total))
        turns = F.xxhash64("vertex", F.lit(turn)).bitwiseAND(F.lit(1)) == 0
        moved = best.where(turns & (F.col("best.offer") > stay + 1e-9)).select("vertex", F.col("best.community").alias("to"))
        after = rounds.keep(state.join(moved, "vertex", "left").select(
            "vertex", F.coalesce("to", "community").alias("community"), "degree", F.col("to").isNotNull().alias("moved")))
        state = after.drop("moved")
        rounds.drop_except(ways, hot, edges, vertices, after, *keep)
        if after.where("moved").count() <= SETTLED * n / 2:
            break
    return after


def merge_vertices(edges: DataFrame, state: DataFrame) -> DataFrame:
    """The edges between communities, and within them as edges from a community to itself: ``(a, b, weight)``."""
    group = state.select("vertex", "community")
    ends = edges.join(group.toDF("a", "x"), "a").join(group.toDF("b", "y"), "b")
    return ends.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.sum("weight").alias("weight"))


def modularity(edges: DataFrame, vertices: DataFrame, total: int) -> float:
    """Of a graph whose vertices are communities."""
    inside = edges.where("a = b").agg(F.sum("weight")).first()[0] or 0
    spread = vertices.agg(F.sum(F.pow(F.col("degree") / (2.0 * total), 2))).first()[0] or 0.0
    return inside / total - spread


def detect_communities(follows: DataFrame) -> DataFrame:
    """``(vertex, community)``: each vertex's community, known by its smallest id.

    Direction, repeats and self-follows are ignored; a vertex without an edge is a community of its own.
    """
    rounds = Rounds(follows.sparkSession, "communities")
    pairs = rounds.keep(Graph.from_follows(follows).pairs)
    graph = Graph.from_edges(pairs)
    edges = rounds.keep(graph.edges.select("a", "b", F.lit(1).cast("bigint").alias("weight")))
    vertices = rounds.keep(graph.profile.where("simple_degree > 0").select("vertex", F.col("simple_degree").alias("degree")))
    total = edges.count()
    members = vertices.select("vertex", F.col("vertex").alias("community"))
    score = modularity(edges, vertices, total) if total else 0.0
    kept = (pairs, vertices)
    while total:
        state = move_vertices(edges, vertices, total, rounds, kept)
        merged = rounds.keep(merge_vertices(edges, state))
        groups = rounds.keep(state.groupBy(F.col("community").alias("vertex")).agg(F.sum("degree").alias("degree")))
        now = modularity(merged, groups, total)
        if now < score + LEAST_GAIN:
            break
        renamed = state.select(F.col("vertex").alias("community"), F.col("community").alias("next"))
        written = rounds.keep(members.join(renamed, "community").select("vertex", F.col("next").alias("community")))
        members, edges, vertices, score = written, merged, groups, now
        kept = (pairs, written)
        rounds.drop_except(edges, vertices, *kept)
    smallest = members.groupBy("community").agg(F.min("vertex").alias("first"))
    named = members.join(smallest, "community").select("vertex", "first")
    return graph.vertices().join(named, "vertex", "left").select("vertex", F.coalesce("first", "vertex").alias("community"))
