"""Exact triangle counting and enumeration.

The plan follows the node-iterator with degree ordering: each undirected edge is oriented
from its lower-ranked endpoint to the higher, rank being ``(degree, id)``. Every vertex then
has at most about ``sqrt(2m)`` out-neighbors, however large its degree, and each triangle has
exactly one vertex whose two out-edges span it (its lowest-ranked vertex, the *apex*).

The default method intersects out-neighbor lists: for each oriented edge ``(u, v)`` the third
vertices of the triangles with apex ``u`` that contain ``v`` are ``out(u) ∩ out(v)``. The lists
are built with one grouping on the source, re-exploded so each edge carries its source's list
without a join, and the target's list is attached by :func:`join_on_vertex`, which handles the
celebrity vertices (the highest-ranked ones, with the shortest lists) by broadcast.

The wedge method materializes every pair of out-neighbors and keeps those closed by an edge;
it is kept for listing wedges and as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triangulum.operators.degrees import attach_degree
from triangulum.operators.edges import canonicalize, undirected_pairs
from triangulum.operators.skew import hot_vertices, join_on_vertex


class Graph:
    """The undirected simple graph of a follow table, with its degrees and orientation.

    Holds lazy DataFrames only; nothing is computed until an action runs. ``pairs`` are the
    distinct unordered pairs including loops, ``edges`` the pairs ``(a, b)`` with ``a < b``,
    ``degrees`` the per-vertex distinct-neighbor counts (a loop adds 1).
    """

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        self.edges = pairs.where(F.col("a") < F.col("b"))
        self.profile = vertex_profile(pairs)
        self.degrees = self.profile.select("vertex", "degree")
        self.hot = hot_vertices(self.degrees)

    @classmethod
    def from_follows(cls, follows: DataFrame, src: str = "src", dst: str = "dst") -> "Graph":
        """Graph of a table of follow rows: nulls dropped, direction and repeats ignored."""
        return cls(undirected_pairs(follows.select(F.col(src).alias("src"), F.col(dst).alias("dst"))))

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Graph of an edge table whose ``(a, b)`` pairs are already distinct with ``a < b``."""
        return cls(edges.select("a", "b"))

    def vertices(self) -> DataFrame:
        """Every vertex, including ids seen only in self-follows: one column ``vertex``."""
        return self.degrees.select("vertex")

    def oriented(self) -> DataFrame:
        """Each edge once as ``(src, dst, src_degree, dst_degree)``, lower rank first."""
        x = attach_degree(self.edges, "a", self.degrees, "a_degree", self.hot)
        x = attach_degree(x, "b", self.degrees, "b_degree", self.hot)
        return orient_rows(x)

    def out_lists(self) -> DataFrame:
        """``(vertex, out)``: each vertex's out-neighbors in the degree orientation."""
        return (self.oriented().groupBy(F.col("src").alias("vertex"))
                .agg(F.collect_list("dst").alias("out")))

    def candidates(self) -> DataFrame:
        """``(src, dst, common)`` per oriented edge, ``common = out(src) ∩ out(dst)``."""
        return intersect_out_lists(self.out_lists(), self.hot)

    def triangles(self) -> DataFrame:
        """Every triangle once as ``(apex, a, b)``: apex lowest-ranked, ``a < b`` by id."""
        c = self.candidates().select("src", "dst", F.explode("common").alias("w"))
        return c.select(F.col("src").alias("apex"), F.least("dst", "w").alias("a"),
                        F.greatest("dst", "w").alias("b"))

    def count(self) -> DataFrame:
        """One row, ``triangles``: the exact triangle count, 0 when there is none."""
        return count_from_candidates(self.candidates())


def vertex_profile(pairs: DataFrame) -> DataFrame:
    """Per vertex: ``degree`` (a loop adds 1), ``simple_degree`` (neighbors other than
    itself) and ``loop`` (has a self-follow), from distinct pairs ``(a, b)``, ``a <= b``."""
    a, b = F.col("a"), F.col("b")
    ends = F.when(a == b, F.array(a)).otherwise(F.array(a, b))
    return (pairs.select(F.explode(ends).alias("vertex"), (a == b).cast("int").alias("_loop"))
            .groupBy("vertex")
            .agg(F.count(F.lit(1)).alias("degree"), F.max("_loop").alias("_l"))
            .select("vertex", "degree", (F.col("degree") - F.col("_l")).alias("simple_degree"),
                    (F.col("_l") == 1).alias("loop")))


def orient_rows(x: DataFrame) -> DataFrame:
    """Orient ``(a, b, a_degree, b_degree)`` rows from lower to higher ``(degree, id)``."""
    a_low = (F.col("a_degree") < F.col("b_degree")) | (
        (F.col("a_degree") == F.col("b_degree")) & (F.col("a") < F.col("b")))
    return x.select(
        F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("dst"),
        F.when(a_low, F.col("a_degree")).otherwise(F.col("b_degree")).alias("src_degree"),
        F.when(a_low, F.col("b_degree")).otherwise(F.col("a_degree")).alias("dst_degree"),
    )


def intersect_out_lists(out_lists: DataFrame, hot: DataFrame, keep: Column | None = None) -> DataFrame:
    """``(src, dst, common)`` for every oriented edge from its source's out-list.

    Exploding the list gives each edge its source's list without a second join; the
    target's list is joined on ``dst``. Edges whose target has no out-neighbors give no row.
    ``keep``, a condition on ``src`` and ``dst``, picks the edges to look at; lists stay whole.
    """
    per_edge = out_lists.select(F.col("vertex").alias("src"), F.explode("out").alias("dst"),
                                F.col("out").alias("src_out"))
    if keep is not None:
        per_edge = per_edge.where(keep)
    table = out_lists.select("vertex", F.col("out").alias("dst_out"))
    joined = join_on_vertex(per_edge, "dst", table, hot)
    return joined.select("src", "dst", F.array_intersect("src_out", "dst_out").alias("common"))


def count_from_candidates(candidates: DataFrame) -> DataFrame:
    """Sum of ``size(common)``: partial sums per task, then one final sum; never null."""
    return candidates.agg(
        F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("triangles"))


def edge_orientation(g: Graph) -> DataFrame:
    """``(a, b, a_low)`` per edge: whether ``a`` is the lower-ranked endpoint. Iterative
    callers compute it once and pass it to :func:`attributed_triangles` every round."""
    x = attach_degree(g.edges, "a", g.degrees, "a_degree", g.hot)
    x = attach_degree(x, "b", g.degrees, "b_degree", g.hot)
    a_low = (F.col("a_degree") < F.col("b_degree")) | (
        (F.col("a_degree") == F.col("b_degree")) & (F.col("a") < F.col("b")))
    return x.select("a", "b", a_low.alias("a_low"))


def attributed_triangles(g: Graph, attrs: DataFrame, swap=None,
                         orientation: DataFrame | None = None) -> DataFrame:
    """Every triangle of ``g`` once with a value carried by each of its three edges.

    ``attrs`` holds ``(a, b, x)`` for every edge of ``g`` (``a < b``). Returns
    ``(u, v, w, x_uv, x_uw, x_vw)`` with ``u < v < w`` in degree rank. ``swap`` maps an edge's
    value when the orientation reverses ``(a, b)`` (for example, direction flags). The
    out-neighbor lists become maps from neighbor to value, so the values come with the
    intersection and no triangle is joined back to the edge table. ``orientation`` (from
    :func:`edge_orientation`) replaces the two degree joins by one join on the pair.
    """
    if orientation is None:
        x = attach_degree(attrs, "a", g.degrees, "a_degree", g.hot)
        x = attach_degree(x, "b", g.degrees, "b_degree", g.hot)
        a_low = (F.col("a_degree") < F.col("b_degree")) | (
            (F.col("a_degree") == F.col("b_degree")) & (F.col("a") < F.col("b")))
    else:
        x = attrs.join(orientation, ["a", "b"])
        a_low = F.col("a_low")
    value = F.col("x") if swap is None else F.when(a_low, F.col("x")).otherwise(swap(F.col("x")))
    oriented = x.select(F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("src"),
                        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("dst"), value.alias("x"))
    maps = oriented.groupBy(F.col("src").alias("vertex")).agg(
        F.map_from_entries(F.collect_list(F.struct("dst", "x"))).alias("m"))
    per_edge = maps.select(F.col("vertex").alias("u"), F.explode("m").alias("v", "x_uv"),
                           F.col("m").alias("mu"))
    joined = join_on_vertex(per_edge, "v", maps.select("vertex", F.col("m").alias("mv")), g.hot)
    common = F.array_intersect(F.map_keys("mu"), F.map_keys("mv"))
    return joined.select("u", "v", "x_uv", "mu", "mv", F.explode(common).alias("w")).select(
        "u", "v", "w", "x_uv", F.element_at("mu", F.col("w")).alias("x_uw"),
        F.element_at("mv", F.col("w")).alias("x_vw"))


def count_triangles(follows: DataFrame) -> DataFrame:
    """Exact triangle count of a follow table: nulls dropped, direction, repeats and
    self-follows ignored. One row, ``triangles``, 0 when there is none."""
    return Graph.from_follows(follows).count()


def count_triangles_by_id(follows: DataFrame) -> DataFrame:
    """Exact count straight from follow rows, starting from the id orientation.

    Rows are rewritten as ``(smaller id, larger id)``, loops dropped and repeats removed; the
    count then pivots on each triangle's lowest-ranked vertex, because a lowest-id pivot
    would give a low-id celebrity's whole neighborhood to one task.
    """
    ided = canonicalize(follows, drop_loops=True).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return Graph(ided.distinct()).count()


def orient_by_degree(edge_degrees: DataFrame) -> DataFrame:
    """Keep rows with ``(src_degree, src) < (dst_degree, dst)``: one direction per edge.

    It filters and never swaps, so its input must hold both directions of every edge, as
    :func:`~triangulum.operators.degrees.edge_degrees` does. Degrees are taken as given.
    """
    missing = [c for c in ("src", "dst", "src_degree", "dst_degree") if c not in edge_degrees.columns]
    if missing:
        raise ValueError(f"edge-degree rows need columns {missing}")
    du, dv = F.col("src_degree"), F.col("dst_degree")
    return edge_degrees.where((du < dv) | ((du == dv) & (F.col("src") < F.col("dst"))))


def count_triangles_by_degree(edge_degrees: DataFrame) -> DataFrame:
    """Exact count from edge-degree rows, each triangle found once at its lowest
    ``(degree, id)`` vertex. Degrees are trusted; an edge present only in its
    high-to-low direction is lost: the input must hold both directions of every edge.

    The rows are scanned once: the out-lists keep each neighbor's degree alongside, which
    gives the hub weights for the target join without a second pass over the input.
    """
    kept = orient_by_degree(edge_degrees).where(F.col("src") != F.col("dst"))
    kept = kept.select("src", "dst", "dst_degree").distinct()
    grouped = (kept.groupBy(F.col("src").alias("vertex"))
               .agg(F.collect_list(F.struct("dst", "dst_degree")).alias("e"))
               .select("vertex", F.col("e.dst").alias("out"), F.col("e.dst_degree").alias("out_degree")))
    per_edge = grouped.select(F.col("vertex").alias("src"), F.posexplode("out").alias("pos", "dst"),
                              F.col("out").alias("src_out"), "out_degree")
    per_edge = per_edge.select("src", "dst", "src_out",
                               F.element_at("out_degree", F.col("pos") + 1).alias("dst_degree"))
    weights = per_edge.select(F.col("dst").alias("vertex"), F.col("dst_degree").alias("degree")).distinct()
    table = grouped.select("vertex", F.col("out").alias("dst_out"))
    joined = join_on_vertex(per_edge.select("src", "dst", "src_out"), "dst", table, hot_vertices(weights))
    return count_from_candidates(
        joined.select(F.array_intersect("src_out", "dst_out").alias("common")))


def wedges_of(out_lists: DataFrame) -> DataFrame:
    """Every unordered pair of distinct out-neighbors of each vertex: ``(apex, a, b)``, ``a < b``.

    Each end is taken from the vertex's sorted list with the part of the list behind it, then
    that part is unpacked. So a vertex with ``k`` out-neighbors gives ``k(k-1)/2`` rows without a
    self-join, and no row ever holds more than one list.
    """
    lists = out_lists.select(F.col("vertex").alias("apex"), F.array_sort(F.array_distinct("out")).alias("_l"))
    first = lists.select("apex", "_l", F.posexplode("_l").alias("_i", "a"))
    rest = F.slice("_l", F.col("_i") + 2, F.size("_l"))
    return first.select("apex", "a", F.explode(rest).alias("b"))


def wedges(follows: DataFrame) -> DataFrame:
    """All wedges of the degree-oriented graph: ``(apex, a, b)`` with ``a < b`` by id."""
    return wedges_of(Graph.from_follows(follows).out_lists())


def close_wedges(follows: DataFrame) -> DataFrame:
    """The degree-ordered wedges closed by an edge: one row ``(apex, a, b)`` per triangle."""
    return Graph.from_follows(follows).triangles()


def count_triangles_by_wedges(follows: DataFrame) -> DataFrame:
    """Same count by the wedge method: wedges counted per end pair (with partial
    aggregation, so a pair shared by many apexes is summed map-side), then joined to the
    edges on the pair."""
    g = Graph.from_follows(follows)
    per_pair = wedges_of(g.out_lists()).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    closed = per_pair.join(g.edges, ["a", "b"], "inner")
    return closed.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("triangles"))


def closing_edge_counts(follows: DataFrame) -> DataFrame:
    """For each edge ``(a, b)``, ``a < b``: triangles whose apex is opposite this edge.

    Each triangle is credited to exactly one edge, so the column sums to the count.
    """
    g = Graph.from_follows(follows)
    per_edge = g.triangles().groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return (g.edges.join(per_edge, ["a", "b"], "left")
            .select("a", "b", F.coalesce("n", F.lit(0)).cast("bigint").alias("triangles")))


def total_triangles(closing_counts: DataFrame) -> DataFrame:
    """Global sum of per-edge closing counts, partial then final; 0, never null."""
    return closing_counts.agg(F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint").alias("triangles"))


def list_triangles(follows: DataFrame) -> DataFrame:
    """Every triangle once as ``(a, b, c)`` with ``a < b < c`` by signed id."""
    t = Graph.from_follows(follows).triangles()
    s = F.array_sort(F.array("apex", "a", "b"))
    return t.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def triangles_per_vertex_of(g: Graph) -> DataFrame:
    """``(vertex, triangles)`` for every vertex of ``g``, 0 when in none."""
    t = g.triangles()
    per = (t.select(F.explode(F.array("apex", "a", "b")).alias("vertex"))
           .groupBy("vertex").agg(F.count(F.lit(1)).alias("n")))
    return (g.vertices().join(per, "vertex", "left")
            .select("vertex", F.coalesce("n", F.lit(0)).cast("bigint").alias("triangles")))


def triangles_per_vertex(follows: DataFrame) -> DataFrame:
    """Number of triangles each vertex belongs to; the column sums to 3 × the count."""
    return triangles_per_vertex_of(Graph.from_follows(follows))


def edge_support_of(g: Graph) -> DataFrame:
    """``(a, b, support)``: triangles containing each edge, 0 when in none."""
    t = g.triangles()
    sides = F.array(F.struct(F.least("apex", "a").alias("a"), F.greatest("apex", "a").alias("b")),
                    F.struct(F.least("apex", "b").alias("a"), F.greatest("apex", "b").alias("b")),
                    F.struct(F.col("a").alias("a"), F.col("b").alias("b")))
    per = t.select(F.inline(sides)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return (g.edges.join(per, ["a", "b"], "left")
            .select("a", "b", F.coalesce("n", F.lit(0)).cast("bigint").alias("support")))


def edge_support(follows: DataFrame) -> DataFrame:
    """Number of triangles containing each edge; the column sums to 3 × the count."""
    return edge_support_of(Graph.from_follows(follows))
