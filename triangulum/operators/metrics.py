"""Graph metrics built on triangle counts and degrees: clustering, triples, assortativity.

Throughout, ``d(x)`` is the number of distinct neighbors of ``x`` other than itself, and the
graph is the undirected simple graph of the follow table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triangulum.operators.skew import join_on_vertex
from triangulum.operators.triangles import Graph, edge_support_of, triangles_per_vertex_of


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side: a union of the rows, then one ``max`` per
    column (each column is non-null in one row only). No join is needed."""
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in cols]
    return u.agg(*[F.max(c).alias(c) for c in cols])


def pairs_among(count):
    """Pairs among ``count`` items, in whole numbers (a double is inexact from 2**53)."""
    return F.shiftright(count.cast("bigint") * (count.cast("bigint") - 1), 1)


def local_clustering(g: Graph) -> DataFrame:
    """``(vertex, degree, triangles, coefficient)``: ``2t / (d(d-1))``, null when ``d < 2``."""
    t = triangles_per_vertex_of(g)
    d = F.col("simple_degree")
    return (g.profile.join(t, "vertex")
            .select("vertex", d.alias("degree"), "triangles",
                    F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1))).alias("coefficient")))


def global_clustering(g: Graph) -> DataFrame:
    """One row: ``triangles``, ``triples`` (paths of length two) and ``transitivity``."""
    tri = g.count()
    triples = g.profile.agg(F.coalesce(F.sum(pairs_among(F.col("simple_degree"))), F.lit(0)).cast("bigint").alias("triples"))
    return one_row(tri, triples).select(
        "triangles", "triples",
        F.when(F.col("triples") > 0, 3.0 * F.col("triangles") / F.col("triples")).alias("transitivity"))


def average_clustering(g: Graph) -> DataFrame:
    """One row: ``vertices``, ``average`` (degree under 2 counts 0), ``average_defined``."""
    return local_clustering(g).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.avg(F.coalesce("coefficient", F.lit(0.0))).alias("average"),
        F.avg("coefficient").alias("average_defined"))


def out_degree_by_id(g: Graph) -> DataFrame:
    """``(vertex, k)``: neighbors with a higher id (partial-aggregated per lower endpoint)."""
    return g.edges.groupBy(F.col("a").alias("vertex")).agg(F.count(F.lit(1)).alias("k"))


def out_degree_by_rank(g: Graph) -> DataFrame:
    """``(vertex, k)``: neighbors of higher ``(degree, id)`` rank."""
    return g.oriented().groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("k"))


def _wedge_sum(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(pairs_among(F.col("k"))), F.lit(0)).cast("bigint").alias(name))


def connected_triples(g: Graph) -> DataFrame:
    """One row: ``triples``, ``closed``, ``open``, ``wedges_by_degree``, ``wedges_by_id``."""
    gc = global_clustering(g)
    return (one_row(gc, _wedge_sum(out_degree_by_rank(g), "wedges_by_degree"),
                    _wedge_sum(out_degree_by_id(g), "wedges_by_id"))
            .select("triples", (3 * F.col("triangles")).alias("closed"),
                    (F.col("triples") - 3 * F.col("triangles")).alias("open"),
                    "wedges_by_degree", "wedges_by_id"))


def graph_summary(follows: DataFrame) -> DataFrame:
    """One-row profile: rows, vertices, edges, loops, degree extremes, wedges, triangles."""
    kept = follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    g = Graph.from_follows(kept)
    size = g.profile.agg(F.count(F.lit(1)).alias("vertices"),
                         F.coalesce(F.sum(F.col("loop").cast("int")), F.lit(0)).cast("bigint").alias("loops"),
                         F.coalesce(F.max("degree"), F.lit(0)).alias("max_degree"),
                         (F.coalesce(F.sum("simple_degree"), F.lit(0)) / 2).cast("bigint").alias("edges"))
    out_max = out_degree_by_rank(g).agg(F.coalesce(F.max("k"), F.lit(0)).alias("max_out_degree"))
    return (one_row(kept.agg(F.count(F.lit(1)).alias("raw_rows")), size, out_max,
                    _wedge_sum(out_degree_by_rank(g), "wedges_by_degree"),
                    _wedge_sum(out_degree_by_id(g), "wedges_by_id"), g.count())
            .select("raw_rows", "vertices", "edges", "loops", "max_degree", "max_out_degree",
                    "wedges_by_degree", "wedges_by_id", "triangles"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(degree, vertices)``: how many vertices have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_by(df: DataFrame, value: str, n: int = 100) -> DataFrame:
    """The ``n`` rows of largest ``value`` (ties by vertex id), ranked 1..n.

    A per-partition top-n then a final top-n: only ``n`` rows per partition move.
    The rank is numbered over those ``n`` rows only.
    """
    top = df.orderBy(F.desc(value), F.asc("vertex")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc("vertex")))
    return top.select(rank.cast("int").alias("rank"), "vertex", value)


def clustering_by_degree_bucket(g: Graph) -> DataFrame:
    """Average local clustering per power-of-two degree bucket ``floor(log2(d))``, ``d >= 2``."""
    lc = local_clustering(g).where(F.col("degree") >= 2)
    bucket = (F.length(F.bin("degree")) - 1).cast("int")
    return (lc.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("vertices"), F.avg("coefficient").alias("avg_coefficient"),
                 F.sum("triangles").cast("bigint").alias("total_triangles")))


def edges_with_degrees(g: Graph) -> DataFrame:
    """Edges ``(a, b)`` with ``da``, ``db`` = simple degrees of the endpoints."""
    table = g.profile.select("vertex", "simple_degree")
    x = join_on_vertex(g.edges, "a", table.withColumnRenamed("simple_degree", "da"), g.hot)
    return join_on_vertex(x, "b", table.withColumnRenamed("simple_degree", "db"), g.hot)


def degree_assortativity(g: Graph) -> DataFrame:
    """One row: ``edges`` and the Pearson correlation of endpoint degrees over both
    directions of every edge; null when either side has zero variance."""
    x = edges_with_degrees(g)
    both = x.select(F.inline(F.array(F.struct(F.col("da").alias("x"), F.col("db").alias("y")),
                                     F.struct(F.col("db").alias("x"), F.col("da").alias("y")))))
    # Both directions of every edge are in, so both sides have the same spread.
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    r = F.when(F.min("x") < F.max("x"), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return both.agg((F.count(F.lit(1)) / 2).cast("bigint").alias("edges"), r.alias("r")).select(
        "edges", F.col("r").alias("assortativity"))


def average_neighbor_degree(g: Graph) -> DataFrame:
    """``(vertex, degree, avg_neighbor_degree)`` for vertices with at least one neighbor."""
    x = edges_with_degrees(g)
    both = x.select(F.inline(F.array(
        F.struct(F.col("a").alias("vertex"), F.col("da").alias("degree"), F.col("db").alias("nd")),
        F.struct(F.col("b").alias("vertex"), F.col("db").alias("degree"), F.col("da").alias("nd")))))
    return both.groupBy("vertex").agg(F.first("degree").alias("degree"),
                                      F.avg("nd").alias("avg_neighbor_degree"))


def edge_jaccard(g: Graph) -> DataFrame:
    """``(a, b, common, union, jaccard)`` per edge: overlap of the endpoints' neighborhoods."""
    x = edges_with_degrees(g).join(edge_support_of(g), ["a", "b"])
    union = F.col("da") + F.col("db") - F.col("support")
    return x.select("a", "b", F.col("support").alias("common"), union.alias("union"),
                    (F.col("support") / union).alias("jaccard"))


def triangle_participation(g: Graph) -> DataFrame:
    """One row: ``vertices``, ``in_triangle`` and their ``ratio``."""
    t = triangles_per_vertex_of(g)
    return t.agg(F.count(F.lit(1)).alias("vertices"),
                 F.count(F.when(F.col("triangles") > 0, 1)).alias("in_triangle")).select(
        "vertices", "in_triangle",
        F.when(F.col("vertices") > 0, F.col("in_triangle") / F.col("vertices")).alias("ratio"))
