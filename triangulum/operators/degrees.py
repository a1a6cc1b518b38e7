"""Vertex degrees and degree-annotated edges.

The degree of a vertex is its number of distinct neighbors, direction ignored; a self-follow
makes a vertex its own neighbor and adds 1. Degrees are counted from rows after the
distinct-pair shuffle, with partial aggregation, so a celebrity's count is summed from
per-partition subtotals instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.edges import symmetric_pairs, undirected_pairs
from triangulum.operators.skew import hot_vertices, join_on_vertex


def degrees_of_pairs(pairs: DataFrame) -> DataFrame:
    """``(vertex, degree)`` from distinct unordered pairs ``(a, b)``, ``a <= b``."""
    a, b = F.col("a"), F.col("b")
    ends = F.when(a == b, F.array(a)).otherwise(F.array(a, b))
    return (pairs.select(F.explode(ends).alias("vertex"))
            .groupBy("vertex").agg(F.count(F.lit(1)).alias("degree")))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Degree of every endpoint of a follow table: ``(vertex, degree)``.

    The degrees sum to ``2m + L`` for ``m`` edges between distinct ids and ``L`` looped ids.
    """
    return degrees_of_pairs(undirected_pairs(edges))


def attach_degree(df: DataFrame, key: str, degrees: DataFrame, name: str,
                  hot: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = degree of ``df[key]``, joining hub vertices by broadcast."""
    table = degrees.select("vertex", F.col("degree").alias(name))
    if hot is None:
        hot = hot_vertices(degrees)
    return join_on_vertex(df, key, table, hot)


def with_endpoint_degree(edges: DataFrame, side: str = "dst") -> DataFrame:
    """Distinct symmetric edges ``(src, dst)`` plus the degree of the ``side`` endpoint."""
    if side not in ("src", "dst"):
        raise ValueError("side must be 'src' or 'dst'")
    pairs = undirected_pairs(edges)
    deg = degrees_of_pairs(pairs)
    return attach_degree(symmetric_pairs(pairs), side, deg, f"{side}_degree")


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Every distinct edge in both directions with both endpoint degrees.

    ``(src, dst, src_degree, dst_degree)``: ``2m + L`` rows. This is the input format of the
    degree-ordered triangle counter.
    """
    pairs = undirected_pairs(edges)
    deg = degrees_of_pairs(pairs)
    hot = hot_vertices(deg)
    sym = symmetric_pairs(pairs)
    sym = attach_degree(sym, "src", deg, "src_degree", hot)
    return attach_degree(sym, "dst", deg, "dst_degree", hot)
