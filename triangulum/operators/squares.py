"""Squares: rings of four accounts, counted without listing them.

The highest-ranked corner of a square, by degree and id, is joined to two others; the fourth lies opposite. All squares
with the same two opposite corners come from their common neighbors, so ``n`` of these make ``n (n - 1) / 2`` squares. Only
neighbors of lower rank than the highest corner are looked at, which keeps celebrities from pairing all their followers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.skew import join_on_vertex
from triangulum.operators.triangles import Graph
from triangulum.session import materialize

BUSIEST = 1024  # pairs of opposite corners joined by broadcast, those with most common neighbors


def squares_per_vertex(follows: DataFrame) -> DataFrame:
    """``(vertex, squares)``: how many squares each vertex is a corner of, 0 for none. The column sums to 4 times their number.

    Direction, repeats and self-follows are ignored. Whether opposite corners are joined doesn't matter.
    """
    graph = Graph.from_edges(materialize(Graph.from_follows(follows).pairs, "pairs"))
    edges = materialize(graph.oriented(), "oriented-edges")
    # Each vertex with its higher neighbors; each edge seen from a middle corner towards any neighbor.
    higher = edges.groupBy(F.col("src").alias("vertex")).agg(F.collect_list(F.struct(F.col("dst_degree").alias("degree"), F.col("dst").alias("id"))).alias("tops"))
    ways = F.inline(F.array(F.struct(F.col("src").alias("middle"), F.struct(F.col("dst_degree").alias("degree"), F.col("dst").alias("id")).alias("end")),
                            F.struct(F.col("dst").alias("middle"), F.struct(F.col("src_degree").alias("degree"), F.col("src").alias("id")).alias("end"))))
    paths = (join_on_vertex(edges.select(ways), "middle", higher, graph.hot).select("middle", "end", F.explode("tops").alias("top"))
             .where("end < top").select("middle", F.col("end.id").alias("low"), F.col("top.id").alias("top")))
    shared = materialize(paths.groupBy("low", "top").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "opposite-corners")

    # A middle corner makes a square with every other common neighbor of the same two.
    busiest = shared.orderBy(F.desc("n"), "low", "top").limit(BUSIEST)
    near = paths.join(F.broadcast(busiest), ["low", "top"], "left")
    far = near.where("n is null").drop("n").join(shared, ["low", "top"])
    middles = near.where("n is not null").unionByName(far).groupBy(F.col("middle").alias("vertex")).agg(F.sum(F.col("n") - 1).alias("squares"))
    own = F.expr("n * (n - 1) div 2")
    ends = shared.select(F.explode(F.array("low", "top")).alias("vertex"), own.alias("squares"))
    found = middles.unionAll(ends).groupBy("vertex").agg(F.sum("squares").alias("squares"))
    return graph.vertices().join(found, "vertex", "left").select("vertex", F.coalesce("squares", F.lit(0)).cast("bigint").alias("squares"))
