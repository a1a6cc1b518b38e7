"""The follow graph through time: who followed whom when, and how long triangles took to close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triangulum.functions.times import MICROS_PER_DAY
from triangulum.operators.changes import FOLLOW, valid_changes
from triangulum.operators.triangles import Graph, attributed_triangles


def follow_periods(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """``(src, dst, followed_at, unfollowed_at)``: one row per period in which a follow lasted.

    The snapshot opens a period at a pair's earliest follow; the feed's events apply after it in
    order of time and change id. A follow of a pair that is followed, or an unfollow of one that
    isn't, changes nothing. ``unfollowed_at`` is null while the period lasts; a period that ends at
    or before its start is left out.
    """
    # Repeated follows of the snapshot change nothing after the earliest; one without a time counts only if no other has one.
    step = F.struct(((F.col("source") == 0) & F.col("at").isNull()).alias("untimed"), "at", "id")
    start = follows.where("src != dst").select("src", "dst", F.lit(0).alias("source"), F.col("followed_at").alias("at"),
                                           F.lit(None).cast("bigint").alias("id"), F.lit(True).alias("on"))
    feed = valid_changes(changes).select("src", "dst", F.lit(1).alias("source"), F.col("event_at").alias("at"),
                                         F.col("change_id").alias("id"), (F.col("op") == FOLLOW).alias("on"))
    in_order = Window.partitionBy("src", "dst").orderBy("source", step)
    # After any event a pair is in the state that the event names, so only switches matter.
    switches = (start.unionByName(feed)
                .withColumn("was_on", F.lag("on", 1, False).over(in_order)).where("on != was_on")
                .withColumn("until", F.lead("at").over(in_order)))
    return switches.where("on and (until is null or until > at)").select(
        "src", "dst", F.col("at").alias("followed_at"), F.col("until").alias("unfollowed_at"))


def triangle_closing_delays(follows: DataFrame) -> DataFrame:
    """``(delay_days, triangles)``: full days between a triangle's second and its last edge.

    An edge exists from the earliest follow between its two accounts, in either direction.
    """
    ends = follows.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                                              F.unix_micros("followed_at").alias("at"))
    edges = ends.groupBy("a", "b").agg(F.min("at").alias("x"))
    times = F.array_sort(F.array("x_uv", "x_uw", "x_vw"))
    delay = F.floor((times[2] - times[1]) / MICROS_PER_DAY).cast("bigint")
    return (attributed_triangles(Graph.from_edges(edges), edges).groupBy(delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("triangles")))
