"""Edge-table operators: null handling, direction, duplicates and neighbor lists.

Input edge tables have ``src`` and ``dst`` columns of vertex ids (other columns are ignored).
A row with a null endpoint is no edge: it is dropped before anything else, since ``least``
and ``greatest`` skip nulls and would turn ``(1, NULL)`` into the loop ``(1, 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_endpoints(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges ``(src, dst)`` with both endpoints present."""
    return edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("src"), F.col(dst).alias("dst"))


def symmetrize(edges: DataFrame) -> DataFrame:
    """Every row in both directions, duplicates and loops kept: a union-all in one scan."""
    e = drop_null_endpoints(edges)
    both = F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                   F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return e.select(F.inline(both))


def canonicalize(edges: DataFrame, drop_loops: bool = False) -> DataFrame:
    """Every row as ``(smaller id, larger id)``: orientation by id. Repeats are kept."""
    e = drop_null_endpoints(edges)
    if drop_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ordered pair; direction and loops are kept."""
    return drop_null_endpoints(edges).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(a, b)``, ``a <= b``: every edge once, loops as ``(a, a)``.

    This is the one shuffle that removes repeats and reciprocal pairs; its partial
    aggregation drops most duplicates before they leave the map side.
    """
    return canonicalize(edges).select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """The undirected simple graph: distinct pairs ``(a, b)`` with ``a < b``, no loops."""
    return undirected_pairs(edges).where(F.col("a") < F.col("b"))


def symmetric_pairs(pairs: DataFrame) -> DataFrame:
    """Both directions ``(src, dst)`` of each distinct pair; a loop appears once."""
    a, b = F.col("a"), F.col("b")
    fwd = F.struct(a.alias("src"), b.alias("dst"))
    rev = F.struct(b.alias("src"), a.alias("dst"))
    return pairs.select(F.inline(F.when(a == b, F.array(fwd)).otherwise(F.array(fwd, rev))))


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Every distinct edge in both directions; a self-follow gives one ``(x, x)`` row."""
    return symmetric_pairs(undirected_pairs(edges))


def adjacency(edges: DataFrame) -> DataFrame:
    """Sorted distinct neighbors of every vertex, direction ignored: ``(vertex, neighbors)``.

    Duplicates are removed by the distinct-pair shuffle first, so the grouping step only
    concatenates; a vertex's list is built in one task because it is one output value.
    """
    return (symmetric_edges(edges)
            .groupBy(F.col("src").alias("vertex"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))


def out_neighbors(oriented: DataFrame) -> DataFrame:
    """Out-neighbors of each source of an oriented edge table: ``(vertex, neighbors)``."""
    return (oriented.groupBy(F.col("src").alias("vertex"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))
