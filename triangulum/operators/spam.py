"""Spam scoring of accounts from their profile and their place in the follow graph.

Graph features are computed with the distributed operators (directed follow counts,
reciprocity, triangles and clustering per account) and joined to the profile at account
level. A gradient-boosted tree model from Spark ML is trained on the labeled accounts.
Labeled accounts are scored out of fold (k folds by a hash of the id, each scored by a model
that never saw its label), so the reported area under the ROC curve is a held-out estimate;
unlabeled accounts are scored by a model trained on every label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.directed import follower_following_counts
from triangulum.operators.metrics import local_clustering
from triangulum.operators.models import out_of_fold_scores
from triangulum.operators.triangles import Graph

FEATURES = ["followers", "following", "mutual", "reciprocity", "follow_ratio", "triangles",
            "clustering", "verified", "suspended", "deactivated", "handle_digits", "handle_length",
            "no_display_name", "no_lang", "created_year"]


def account_features(accounts: DataFrame, follows: DataFrame) -> DataFrame:
    """One row per account: ``account_id``, ``label`` (null when unknown) and features."""
    counts = follower_following_counts(follows)
    lc = local_clustering(Graph.from_follows(follows)).select(
        F.col("vertex").alias("account_id"), "triangles", F.coalesce("coefficient", F.lit(0.0)).alias("clustering"))
    handle = F.coalesce(F.col("handle"), F.lit(""))
    base = accounts.select(
        "account_id", F.col("is_spam").cast("double").alias("label"),
        F.col("verified").cast("double").alias("verified"),
        (F.col("status") == "suspended").cast("double").alias("suspended"),
        (F.col("status") == "deactivated").cast("double").alias("deactivated"),
        F.length(F.regexp_replace(handle, "[^0-9]", "")).cast("double").alias("handle_digits"),
        F.length(handle).cast("double").alias("handle_length"),
        F.col("display_name").isNull().cast("double").alias("no_display_name"),
        F.col("lang").isNull().cast("double").alias("no_lang"),
        F.year("created_at").cast("double").alias("created_year"))
    x = base.join(counts, "account_id", "left").join(lc, "account_id", "left")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ["followers", "following", "mutual", "triangles", "clustering"]}
    x = x.select("account_id", "label", *[filled[c].alias(c) if c in filled else F.col(c) for c in
                                          ["followers", "following", "mutual", "triangles", "clustering", "verified",
                                           "suspended", "deactivated", "handle_digits", "handle_length",
                                           "no_display_name", "no_lang", "created_year"]])
    return x.select("*",
                    F.when(F.col("following") > 0, F.col("mutual") / F.col("following")).otherwise(0.0).alias("reciprocity"),
                    (F.log1p("following") - F.log1p("followers")).alias("follow_ratio"))


def score_accounts(features: DataFrame, folds: int = 5, seed: int = 17) -> tuple[DataFrame, float]:
    """``(scores, held_out_auc)``: ``(account_id, spam_score)`` for every account."""
    scores, auc = out_of_fold_scores(features, FEATURES, ["account_id"], folds, seed)
    return scores.select("account_id", F.col("score").alias("spam_score")), auc
