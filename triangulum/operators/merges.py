"""When separate groups of accounts were first joined by a follow, and how large they were.

Adding edges one by one is a sequential job, so the edges, numbered in order of time, are cut in halves again and again.
What the earlier half does to the later one is known from its connected components alone: their vertices shrink to one, which
carries the number of accounts it stands for. Edges within such a vertex merge nothing and fall away, and of several between
the same two only the first can merge them. All halves of one length are treated together, so the steps grow with the logarithm of the
number of edges. Once a range is short, one task adds its edges in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triangulum.operators.components import component_labels
from triangulum.operators.numbering import number_keys
from triangulum.operators.skew import hot_vertices, join_on_vertex
from triangulum.operators.triangles import Graph
from triangulum.session import Rounds

RANGE_BITS = 16  # a task adds the edges of ranges of 2**16
VERTEX_BITS = 40  # room for the number of a vertex beside that of its range


def component_merges(follows: DataFrame, range_bits: int = RANGE_BITS) -> DataFrame:
    """``(a, b, merged_at, a_size, b_size)``: each edge that joined two groups, and their sizes just before.

    ``follows`` has ``src``, ``dst`` and ``followed_at``. An edge exists from its earliest follow on, in either direction; equal
    times go by ``a``, then ``b``, and edges without any time come first. Rows with a null endpoint and self-follows are no edges.
    """
    rounds = Rounds(follows.sparkSession, "merges")
    joined = follows.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    edges = rounds.keep(number_keys(joined.agg(F.min("followed_at").alias("merged_at")), "merged_at", "a", "b"))
    graph = Graph.from_edges(edges)
    numbers = rounds.keep(number_keys(graph.vertices(), "vertex"))
    ends = join_on_vertex(edges.select("number", "a", "b"), "a", numbers.withColumnRenamed("number", "u"), graph.hot)
    ends = join_on_vertex(ends, "b", numbers.withColumnRenamed("number", "v"), graph.hot)
    one = F.lit(1).cast("bigint")
    left = rounds.keep(ends.select("number", "u", "v", one.alias("u_size"), one.alias("v_size")))

    last = edges.agg(F.max("number")).first()[0] or 0
    for bit in reversed(range(range_bits, last.bit_length())):
        left = rounds.keep(shrink_later_halves(left, bit))
        rounds.drop_except(edges, left)
    sizes = (left.groupBy(F.shiftright("number", range_bits)).applyInPandas(add_in_order, "number bigint, a_size bigint, b_size bigint"))
    return edges.join(sizes, "number").select("a", "b", "merged_at", "a_size", "b_size")


def shrink_later_halves(edges: DataFrame, bit: int) -> DataFrame:
    """Replace vertices in the later half of each range of ``2**(bit + 1)`` numbers by their components in the earlier half."""
    def key(vertex: str) -> Column:
        return F.shiftleft(F.shiftright("number", bit + 1), VERTEX_BITS) + F.col(vertex)

    is_later = F.shiftright("number", bit).bitwiseAND(F.lit(1)) == 1
    earlier, later = edges.where(~is_later), edges.where(is_later)
    rounds = Rounds(edges.sparkSession, "merge-groups")
    labels = component_labels(earlier.select(key("u").alias("a"), key("v").alias("b")))
    weights = earlier.select(F.inline(F.array(F.struct(key("u").alias("vertex"), F.col("u_size").alias("size")),
                                              F.struct(key("v").alias("vertex"), F.col("v_size").alias("size"))))).distinct()
    members = rounds.keep(labels.join(weights, "vertex"))
    totals = members.groupBy(F.col("component").alias("vertex")).agg(F.sum("size").alias("total"))
    largest = hot_vertices(members.groupBy(F.col("component").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
    number = F.col("component").bitwiseAND(F.lit((1 << VERTEX_BITS) - 1))
    groups = rounds.keep(join_on_vertex(members, "component", totals, largest).select("vertex", number.alias("group"), "total"))

    for end in ("u", "v"):
        keyed = later.withColumn("key", key(end))
        hot = hot_vertices(keyed.groupBy(F.col("key").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
        found = join_on_vertex(keyed, "key", groups, hot, "left")
        later = rounds.keep(found.withColumns({end: F.coalesce("group", end), f"{end}_size": F.coalesce("total", f"{end}_size")})
                            .drop("key", "group", "total"))
    first = (later.where("u <> v").groupBy(F.shiftright("number", bit).alias("range"), "u", "v", "u_size", "v_size")
             .agg(F.min("number").alias("number")))
    return earlier.unionByName(first.drop("range"))


def add_in_order(edges: pd.DataFrame) -> pd.DataFrame:
    """The edges of one range that merge two groups, with the sizes of both."""
    edges = edges.sort_values("number")
    above: dict[int, int] = {}
    size = {**dict(zip(edges.u, edges.u_size)), **dict(zip(edges.v, edges.v_size))}

    def top(vertex: int) -> int:
        while (up := above.get(vertex, vertex)) != vertex:
            above[vertex] = above.get(up, up)
            vertex = up
        return vertex

    def merges() -> Iterator[tuple[int, int, int]]:
        for number, u, v in zip(edges.number, edges.u, edges.v):
            u, v = top(u), top(v)
            if u != v:
                yield number, size[u], size[v]
                small, large = sorted((u, v), key=size.get)
                above[small] = large
                size[large] += size[small]

    return pd.DataFrame(merges(), columns=["number", "a_size", "b_size"])
