"""Joins on a vertex key that stay balanced when a few vertices hold most rows.

In a follow graph one celebrity can be an endpoint of a large share of all edges, so a plain
shuffle join on an endpoint sends that share to one task. :func:`join_on_vertex` splits the
work: the ``hot`` vertices, a set bounded in size by construction, are joined through a
broadcast; every other row goes through an ordinary shuffle join, in which the hot rows are
spread by a hash of the whole row instead of their key. Adaptive skew-join handling stays on
as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of vertices joined by broadcast. Top-ranked vertices only have out-neighbors of
# higher rank, so the out-neighbor lists of this many vertices hold under HOT^2 ids
# (about 8 MB at 1024), whatever the size of the graph.
HOT_VERTICES = 1024


def hot_vertices(weights: DataFrame, weight: str = "degree", limit: int = HOT_VERTICES) -> DataFrame:
    """The ``limit`` vertices of highest ``weight``, as one column ``vertex``.

    ``weights`` has one row per vertex. The plan is a per-partition top-k then a final
    top-k of at most ``limit`` rows per partition, so the result is bounded by ``limit``.
    """
    return weights.orderBy(F.desc(weight), F.desc("vertex")).limit(limit).select("vertex")


def join_on_vertex(df: DataFrame, key: str, table: DataFrame, hot: DataFrame,
                   how: str = "inner") -> DataFrame:
    """Add the columns of ``table`` (keyed by ``vertex``) to ``df`` rows where ``df[key]`` matches.

    ``hot`` lists at most a bounded number of vertices (see :func:`hot_vertices`); their
    rows of ``table`` are broadcast. ``how`` is ``"inner"`` or ``"left"``.
    """
    attrs = [c for c in table.columns if c != "vertex"]
    # Rows are marked hot from the hot list itself, so a hot vertex missing from ``table``
    # (for example a celebrity with no out-neighbors) is still kept off the shuffle.
    flags = F.broadcast(hot.select(F.col("vertex").alias("_fk"), F.lit(True).alias("_hot")))
    hot_rows = table.join(F.broadcast(hot), "vertex", "left_semi")
    hot_b = F.broadcast(hot_rows.select(
        F.col("vertex").alias("_hk"), F.lit(True).alias("_hit"),
        *[F.col(c).alias(f"_h_{c}") for c in attrs]))
    x = (df.join(flags, F.col(key) == F.col("_fk"), "left")
         .join(hot_b, F.col(key) == F.col("_hk"), "left"))
    is_hot = F.col("_hot").isNotNull()
    scalars = [c for c, t in df.dtypes if not t.startswith(("array", "map", "struct"))]
    spread = F.xxhash64(*[F.col(c) for c in scalars])
    # Hot rows and rows with a null key are spread by a row hash: they never match a
    # cold row, and they must not all land in one partition.
    spread_row = is_hot | F.col(key).isNull()
    x = x.withColumn("_jk", F.when(spread_row, spread).otherwise(F.col(key))).withColumn("_jh", spread_row)
    cold = table.select(F.col("vertex").alias("_ck"), F.lit(True).alias("_cold"),
                        *[F.col(c).alias(f"_c_{c}") for c in attrs])
    y = x.join(cold, (F.col("_jk") == F.col("_ck")) & ~F.col("_jh"), "left")
    if how == "inner":
        y = y.where(F.col("_hit").isNotNull() | F.col("_cold").isNotNull())
    elif how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    return y.select(*df.columns, *[F.coalesce(f"_h_{c}", f"_c_{c}").alias(c) for c in attrs])
