"""How soon a post could reach each account when it is passed on along follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.skew import hot_vertices, join_on_vertex
from triangulum.session import Rounds


def earliest_arrival(periods: DataFrame, authors: DataFrame) -> DataFrame:
    """``(vertex, reached_at)``: when each account first follows somebody who has the post of the ``authors``.

    ``periods`` has ``(src, dst, followed_at, unfollowed_at)``; a follow holds until just before its end, or for good if that is
    null. ``authors(vertex)`` have the post before any follow and get no row. An account passes the post on
    at the moment it gets it, so a path counts only if its follows last until the post comes by.

    Each round hands on only what the one before improved.
    """
    rounds = Rounds(periods.sparkSession, "arrival")
    authors = authors.where("vertex is not null").select("vertex").distinct()
    periods = rounds.keep(periods.join(authors.toDF("src"), "src", "left_anti").select("src", "dst", "followed_at", "unfollowed_at"))
    followers = periods.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    hot = rounds.keep(hot_vertices(followers))
    fresh = rounds.keep(authors.select("vertex", F.lit(None).cast("timestamp").alias("reached_at")))
    reached = rounds.keep(fresh.where("false"))
    while not fresh.isEmpty():
        at = F.greatest("followed_at", "reached_at")  # ignores the authors' null
        got = (join_on_vertex(periods, "dst", fresh.withColumn("has", F.lit(True)), hot).where("has").select("src", "unfollowed_at", at.alias("at"))
               .where("unfollowed_at is null or at < unfollowed_at").groupBy("src").agg(F.min("at").alias("at")))
        after = rounds.keep(reached.join(got, F.col("vertex") == F.col("src"), "full").select(
            F.coalesce("vertex", "src").alias("vertex"), F.least("reached_at", "at").alias("reached_at"),
            (F.col("at").isNotNull() & (F.col("reached_at").isNull() | (F.col("at") < F.col("reached_at")))).alias("sooner")))
        reached, fresh = after.drop("sooner"), after.where("sooner").drop("sooner")
        rounds.drop_except(periods, hot, after)
    return reached
