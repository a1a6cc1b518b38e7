"""Influence of accounts: a follow counts for more from an influential account that follows few."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.session import Rounds

# Share of its score that an account passes on to those it follows.
PASSED_ON = 0.85
MIXED_ROUNDS = 4  # so many rounds in a row are mixed into better scores
LIST_LENGTH = 1000  # accounts in one list of followed accounts, about


def follow_lists(pairs: DataFrame) -> DataFrame:
    """``(src, following, followed)``: whom each account follows, in several lists if it follows many."""
    following = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("following"))
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("following") / LIST_LENGTH))
    return (pairs.join(following, "src").groupBy("src", "following", part.alias("part"))
            .agg(F.collect_list("dst").alias("followed")).drop("part"))


def mixing_weights(products: np.ndarray) -> np.ndarray:
    """Weights with the sum 1 for which the weighted sum of some changes is smallest.

    ``products`` holds the inner product of each two changes.
    """
    scale = 1 / np.sqrt(np.maximum(products.diagonal(), 1e-300))
    # The small addition keeps changes that are copies of each other solvable.
    alike = products * np.outer(scale, scale) + 1e-13 * np.eye(len(products))
    weights = np.linalg.solve(alike, scale) * scale
    return weights / weights.sum()


def account_influence(follows: DataFrame, precision: float = 1e-7) -> DataFrame:
    """``(account_id, score)`` for every account in a follow; the scores sum to 1.

    An account passes a fixed share of its score on, split evenly among the accounts it follows, or
    among all accounts if it follows nobody; the rest is spread evenly. Rounds go on until no score
    changes by more than the share ``precision`` of itself, which takes a number of rounds that
    doesn't depend on the size of the graph. After every few rounds their scores are mixed so that their changes
    cancel out as far as possible, which saves more than half of the rounds. Repeated follows, self-follows and rows
    with a missing end don't count. Each round sums what an account gets in its map tasks first, so an account
    followed by everyone is no burden for one task.
    """
    rounds = Rounds(follows.sparkSession, "influence")
    pairs = rounds.keep(follows.where("src != dst").select("src", "dst").distinct())
    lists = rounds.keep(follow_lists(pairs))
    ends = F.inline(F.array(F.struct(F.col("src").alias("account_id"), F.lit(False).alias("idle")),
                            F.struct(F.col("dst").alias("account_id"), F.lit(True).alias("idle"))))
    accounts = rounds.keep(pairs.select(ends).groupBy("account_id").agg(F.min("idle").alias("idle")))
    n, n_idle = accounts.agg(F.count(F.lit(1)), F.count_if("idle")).first()
    least = (1 - PASSED_ON) / max(n, 1)
    # ``tried`` has the scores since the last mixing, the latest at the end; ``unlinked`` what idle accounts had of each.
    scores, unlinked = accounts.withColumn("tried", F.array(F.lit(1.0 / max(n, 1)))), [n_idle / max(n, 1)]
    latest, before = F.element_at("tried", -1), F.element_at("tried", -2)
    change = 1.0 if n else 0.0
    while change > precision:
        shares = scores.select(F.col("account_id").alias("src"), latest.alias("score"))
        received = (lists.join(shares, "src").select(F.explode("followed").alias("account_id"), (F.col("score") / F.col("following")).alias("share"))
                    .groupBy("account_id").agg(F.sum("share").alias("received")))
        score = least + PASSED_ON * (F.coalesce("received", F.lit(0.0)) + unlinked[-1] / n)
        scores = rounds.keep(scores.join(received, "account_id", "left")
                             .select("account_id", "idle", F.concat("tried", F.array(score)).alias("tried")))
        rounds.drop_except(lists, scores)
        change, idle = scores.agg(F.max(F.abs((latest - before) / latest)), F.sum(F.when(F.col("idle"), latest))).first()
        unlinked.append(idle or 0.0)
        if change > precision and len(unlinked) > MIXED_ROUNDS:
            changes = [F.col("tried")[i + 1] - F.col("tried")[i] for i in range(MIXED_ROUNDS)]
            # In proportion to the scores, a round never makes the changes larger.
            products = scores.agg(*(F.sum(a * b / F.greatest(latest, F.lit(least))) for a in changes for b in changes)).first()
            weights = mixing_weights(np.array(products).reshape(MIXED_ROUNDS, -1)).tolist()
            mixed = sum(w * F.col("tried")[i + 1] for i, w in enumerate(weights))
            scores = scores.withColumn("tried", F.array(mixed))
            unlinked = [sum(w * x for w, x in zip(weights, unlinked[1:]))]
    return scores.select("account_id", latest.alias("score"))
