"""Will a new one-way follow be returned? Examples and graph features from the change feed.

Each example is a valid follow event ``u → v`` whose reverse ``v → u`` was absent when it
happened (snapshot state updated by earlier events). Its label is whether a valid
``v → u`` follow event comes later in the feed. Features describe both accounts and the pair in the graph as it
was just before the event: follower and following counts, how often ``v`` follows back, and the neighbors the two
share. The shared neighbors of a pair are found from the endpoint with fewer neighbors, so the work
per pair is bounded by the smaller degree and a celebrity's neighborhood is never expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triangulum.functions.times import utc_date
from triangulum.operators.changes import FOLLOW, snapshot_pairs, valid_changes
from triangulum.operators.history import follow_periods
from triangulum.operators.skew import hot_vertices
from triangulum.session import materialize

COUNTS = ["followers", "following", "mutual"]
FEATURES = ["u_followers", "u_following", "u_mutual", "v_followers", "v_following", "v_mutual",
            "v_back_rate", "u_back_rate", "common", "min_degree", "max_degree"]


def follow_back_examples(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """``(src, dst, event_at, label)`` for new one-way follows in the feed."""
    ev = valid_changes(changes)
    follows_ev = ev.where(F.col("op") == FOLLOW).select("change_id", "src", "dst", "event_at")
    reverse_ev = ev.select(F.col("src").alias("dst"), F.col("dst").alias("src"),
                           F.col("op").alias("r_op"), F.col("event_at").alias("r_at"),
                           F.col("change_id").alias("r_id"))
    snap = snapshot_pairs(follows).select(F.col("src").alias("dst"), F.col("dst").alias("src"),
                                          F.lit(True).alias("r_snap"))
    x = follows_ev.join(reverse_ev, ["src", "dst"], "left")
    before = (F.col("r_at") < F.col("event_at")) | ((F.col("r_at") == F.col("event_at")) & (F.col("r_id") < F.col("change_id")))
    state = (x.groupBy("change_id", "src", "dst", "event_at")
             .agg(F.max(F.when(before, F.struct("r_at", "r_id", "r_op"))).alias("last_before"),
                  F.max(F.when(~before & (F.col("r_op") == FOLLOW), 1)).alias("returned")))
    state = state.join(snap, ["src", "dst"], "left")
    reverse_present = F.when(F.col("last_before").isNotNull(), F.col("last_before.r_op") == FOLLOW) \
        .otherwise(F.coalesce("r_snap", F.lit(False)))
    return state.where(~reverse_present).select(
        "src", "dst", "event_at", F.coalesce("returned", F.lit(0)).cast("double").alias("label"))


def count_steps(periods: DataFrame) -> DataFrame:
    """``(vertex, at, followers, following, mutual)``: how each start and end of a follow changes an account's counts."""
    back = periods.where("src > dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("followed_at").alias("b_from"), F.col("unfollowed_at").alias("b_until"))
    start, end = F.greatest("followed_at", "b_from"), F.least("unfollowed_at", "b_until")  # an open end is null and ignored
    mutual = periods.where("src < dst").join(back, ["src", "dst"]).select("src", "dst", start.alias("followed_at"), end.alias("unfollowed_at")).where(
        "unfollowed_at is null or followed_at < unfollowed_at")

    def steps(rows: DataFrame, vertex: str, *changes: int) -> DataFrame:
        at = lambda time, sign: F.struct(F.col(vertex).alias("vertex"), F.col(time).alias("at"),
                                         *[F.lit(sign * n).cast("bigint").alias(c) for c, n in zip(COUNTS, changes)])
        return rows.select(F.inline(F.array(at("followed_at", 1), at("unfollowed_at", -1)))).where("at is not null")

    return steps(periods, "dst", 1, 0, 0).unionAll(steps(periods, "src", 0, 1, 0)).unionAll(
        steps(mutual, "src", 0, 0, 1)).unionAll(steps(mutual, "dst", 0, 0, 1))


def counts_before(steps: DataFrame, moments: DataFrame) -> DataFrame:
    """The sums of ``steps`` before each of the distinct ``moments(vertex, at)``.

    Whole days are added up first, so no task sorts more than an account's days or its steps of one day. Only days with a moment go on.
    """
    steps = steps.withColumn("day", utc_date("at"))
    moments = moments.withColumn("day", utc_date("at"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in COUNTS]
    days = moments.select("vertex", "day").distinct()
    sums = lambda window: [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in COUNTS]
    earlier = Window.partitionBy("vertex").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = (steps.withColumn("asked", F.lit(False)).unionByName(moments.select("vertex", "at", *nothing, "day", F.lit(True).alias("asked")))
              .groupBy("vertex", "day").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("asked").alias("asked")))
    by_day = by_day.select("vertex", "day", "asked", *sums(earlier)).where("asked").drop("asked").toDF("vertex", "day", *[f"{c}_earlier" for c in COUNTS])
    same_day = (steps.join(days, ["vertex", "day"], "left_semi").withColumn("is_step", F.lit(True))
                .unionByName(moments.select("vertex", "at", *nothing, "day", F.lit(False).alias("is_step"))))
    so_far = Window.partitionBy("vertex", "day").orderBy("at", "is_step").rowsBetween(Window.unboundedPreceding, 0)
    return (same_day.select("vertex", "day", "at", "is_step", *sums(so_far)).where("not is_step").join(by_day, ["vertex", "day"])
            .select("vertex", "at", *[(F.col(c) + F.col(f"{c}_earlier")).cast("double").alias(c) for c in COUNTS]))


def common_neighbors(pairs: DataFrame, periods: DataFrame) -> DataFrame:
    """``(src, dst, event_at, common)`` for the pairs that shared neighbors just before ``event_at``, direction ignored.

    ``pairs`` has ``(src, dst, event_at, small, large)``, the last two being the ends with fewer and with more neighbors.
    """
    held = (F.col("since") < F.col("event_at")) & (F.col("until").isNull() | (F.col("until") >= F.col("event_at")))
    edges = periods.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                           F.col("followed_at").alias("since"), F.col("unfollowed_at").alias("until"))
    near = edges.select(F.inline(F.array(F.struct(F.col("a").alias("small"), F.col("b").alias("w"), "since", "until"),
                                         F.struct(F.col("b").alias("small"), F.col("a").alias("w"), "since", "until"))))
    # A celebrity is never the smaller end of a pair with an ordinary account. The busiest
    # vertices that are no such end, a bounded set, drop out before any shuffle.
    busy = hot_vertices(near.groupBy(F.col("small").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
    unused = busy.join(pairs.select(F.col("small").alias("vertex")).distinct(), "vertex", "left_anti")
    near = near.join(F.broadcast(unused.toDF("small")), "small", "left_anti")
    expanded = pairs.join(near, "small").where(held & (F.col("w") != F.col("large"))).select("src", "dst", "event_at", "large", "w").distinct()
    closing = (F.least("large", "w") == F.col("a")) & (F.greatest("large", "w") == F.col("b")) & held
    return expanded.join(edges, closing, "left_semi").groupBy("src", "dst", "event_at").agg(F.count(F.lit(1)).cast("double").alias("common"))


def follow_back_features(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """Examples with their features from the graph just before each event."""
    periods = materialize(follow_periods(follows, changes), "follow-periods")
    examples = materialize(follow_back_examples(follows, changes), "follow-back-examples")
    moments = examples.select(F.explode(F.array("src", "dst")).alias("vertex"), F.col("event_at").alias("at")).distinct()
    counts = materialize(counts_before(count_steps(periods), moments), "counts-before")
    x = examples
    for end, prefix in (("src", "u"), ("dst", "v")):
        rate = F.when(F.col("followers") > 0, F.col("mutual") / F.col("followers")).otherwise(0.0)
        x = x.join(counts.select(F.col("vertex").alias(end), F.col("at").alias("event_at"), *[F.col(c).alias(f"{prefix}_{c}") for c in COUNTS],
                                 rate.alias(f"{prefix}_back_rate"),
                                 (F.col("followers") + F.col("following") - F.col("mutual")).alias(f"{prefix}_degree")), [end, "event_at"])
    u_small = F.col("u_degree") <= F.col("v_degree")
    x = materialize(x.withColumn("min_degree", F.least("u_degree", "v_degree")).withColumn("max_degree", F.greatest("u_degree", "v_degree")), "account-features")
    pairs = x.select("src", "dst", "event_at", F.when(u_small, F.col("src")).otherwise(F.col("dst")).alias("small"),
                     F.when(u_small, F.col("dst")).otherwise(F.col("src")).alias("large")).distinct()
    return x.join(common_neighbors(pairs, periods), ["src", "dst", "event_at"], "left").select(
        "src", "dst", "event_at", "label", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in FEATURES])
