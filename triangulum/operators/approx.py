"""Approximate graph statistics: sketches and sampling estimators.

Distinct counts and quantiles use Spark's built-in sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), merged across tasks as partial aggregates. The triangle
estimator looks at a random share ``p`` of the edges, chosen by a hash of the edge and a seed (so
a task retry keeps the same sample). For each it counts the triangles that the exact method finds at
this edge, from whole neighbor lists, and divides the sum by ``p``. Every triangle is found at one edge,
so the estimate is unbiased, and the work of joining and intersecting lists falls with ``p``.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triangulum.operators.metrics import one_row
from triangulum.operators.triangles import Graph, count_from_candidates, intersect_out_lists

QUANTILES = (0.5, 0.9, 0.99, 0.999)
_HASH_RANGE = float(2 ** 63)


def approx_distinct_vertices(follows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``accounts``: distinct non-null ids among ``src`` and ``dst`` (HyperLogLog++)."""
    ids = follows.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())
    return ids.agg(F.approx_count_distinct("id", rsd).alias("accounts"))


def approx_degree_quantiles(degrees: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``(q, degree)`` per quantile; the rank error is at most about ``1/accuracy`` of ``n``."""
    qs = F.percentile_approx("degree", list(quantiles), accuracy)
    row = degrees.agg(qs.alias("v"))
    return row.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                                            F.col("v").alias("degree")))).select(
        F.col("q").cast("double").alias("q"), F.col("degree").cast("bigint").alias("degree"))


def top_followees(follows: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts receiving at least ``share`` of all distinct follow pairs, with counts.

    Counts are exact: the distinct-pair shuffle plus a partially aggregated count per
    followed account cost no more than a frequency sketch's pass, and exact counts are
    within any tolerance.
    """
    pairs = (follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .select("src", "dst").distinct())
    per = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
    threshold = pairs.agg(F.count(F.lit(1)) * F.lit(share)).scalar()
    return per.where(F.col("followers") >= threshold).select(F.col("dst").alias("account_id"), "followers")


def in_sample(p: float, seed: int) -> Column:
    """Whether an edge ``(src, dst)`` is in a random share ``p`` of all edges, by a seeded hash."""
    return F.abs(F.xxhash64("src", "dst", F.lit(seed)).cast("double")) / F.lit(_HASH_RANGE) <= F.lit(p)


def approx_triangles(follows: DataFrame, p: float = 0.2, seed: int | None = None) -> DataFrame:
    """One row ``triangles``: an unbiased estimate from a random share ``p`` of the edges."""
    seed = random.randrange(2 ** 31) if seed is None else seed
    g = Graph.from_follows(follows)
    found = count_from_candidates(intersect_out_lists(g.out_lists(), g.hot, in_sample(p, seed)))
    return found.select(F.round(F.col("triangles") / F.lit(p)).cast("bigint").alias("triangles"))


def approx_transitivity(follows: DataFrame, p: float = 0.4, seed: int | None = None) -> DataFrame:
    """One row ``transitivity``: ``3 T / triples`` with ``T`` estimated from an edge sample
    and the connected triples counted exactly from degrees."""
    g = Graph.from_follows(follows)
    d = F.col("simple_degree")
    triples = g.profile.agg(F.sum(d * (d - 1) / 2).alias("triples"))
    t = approx_triangles(follows, p, seed)
    return one_row(t, triples).select(
        F.when(F.col("triples") > 0, F.least(F.lit(1.0), 3.0 * F.col("triangles") / F.col("triples")))
        .alias("transitivity"))
