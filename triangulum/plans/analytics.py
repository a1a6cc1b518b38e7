"""Table-level graph analytics over the follow table: clustering, degrees, directed
structure. Each function takes a session and the tables folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.operators import approx as A
from triangulum.operators import components as C
from triangulum.operators import cores as K
from triangulum.operators import directed as Di
from triangulum.operators import follow_back as Fb
from triangulum.operators import metrics as M
from triangulum.operators import models as Mo
from triangulum.operators import spam as Sp
from triangulum.operators import subgraphs as S
from triangulum.operators.triangles import Graph, triangles_per_vertex_of
from triangulum.session import materialize, new_work_path
from triangulum.sources import tables


def _graph(spark: SparkSession, root: str) -> Graph:
    return Graph.from_follows(tables.follow_edges(spark, root))


def local_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    return M.local_clustering(_graph(spark, root))


def global_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    return M.global_clustering(_graph(spark, root))


def average_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    return M.average_clustering(_graph(spark, root))


def connected_triples(spark: SparkSession, root: str) -> DataFrame:
    return M.connected_triples(_graph(spark, root))


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.graph_summary(tables.follow_edges(spark, root))


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return M.degree_distribution(_graph(spark, root).degrees)


def top_vertices_by_degree(spark: SparkSession, root: str) -> DataFrame:
    return M.top_by(_graph(spark, root).degrees, "degree", 100)


def top_vertices_by_triangles(spark: SparkSession, root: str) -> DataFrame:
    return M.top_by(triangles_per_vertex_of(_graph(spark, root)), "triangles", 100)


def clustering_by_degree_bucket(spark: SparkSession, root: str) -> DataFrame:
    return M.clustering_by_degree_bucket(_graph(spark, root))


def degree_assortativity(spark: SparkSession, root: str) -> DataFrame:
    return M.degree_assortativity(_graph(spark, root))


def average_neighbor_degree(spark: SparkSession, root: str) -> DataFrame:
    return M.average_neighbor_degree(_graph(spark, root))


def edge_jaccard(spark: SparkSession, root: str) -> DataFrame:
    return M.edge_jaccard(_graph(spark, root))


def triangle_participation(spark: SparkSession, root: str) -> DataFrame:
    return M.triangle_participation(_graph(spark, root))


def follower_following_counts(spark: SparkSession, root: str) -> DataFrame:
    return Di.follower_following_counts(tables.follow_edges(spark, root))


def reciprocity(spark: SparkSession, root: str) -> DataFrame:
    return Di.reciprocity(tables.follow_edges(spark, root))


def mutual_follow_triangles(spark: SparkSession, root: str) -> DataFrame:
    return Di.mutual_follow_triangles(tables.follow_edges(spark, root))


def cyclic_triangles(spark: SparkSession, root: str) -> DataFrame:
    return Di.cyclic_triangles(tables.follow_edges(spark, root))


def transitive_triangles(spark: SparkSession, root: str) -> DataFrame:
    return Di.transitive_triangles(tables.follow_edges(spark, root))


def triangles_among_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Triangle count of the graph induced by accounts whose status is exactly 'active'."""
    active = (tables.accounts(spark, root, "account_id", "status")
              .where(F.col("status") == "active").select(F.col("account_id").alias("vertex")))
    return S.induced_count(tables.follow_edges(spark, root), active)


def triangles_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language (trimmed, lower case): accounts and triangles inside that language."""
    acc = tables.accounts(spark, root, "account_id", "lang")
    lang = F.lower(F.trim("lang"))
    groups = acc.where(lang.isNotNull()).select(F.col("account_id").alias("vertex"), lang.alias("group"))
    return S.triangles_by_group(tables.follow_edges(spark, root), groups).select(
        F.col("group").alias("lang"), F.col("members").alias("accounts"), "triangles")


def triangles_by_year(spark: SparkSession, root: str) -> DataFrame:
    return S.triangles_by_year(tables.follow_edges(spark, root, "src", "dst", "followed_at"))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    return C.connected_components(_graph(spark, root))


def triangles_per_component(spark: SparkSession, root: str) -> DataFrame:
    g = _graph(spark, root)
    return C.component_triangles(g, C.connected_components(g))


def approx_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Triangle count estimated from a seeded edge sample (rate 0.65)."""
    return A.approx_triangles(tables.follow_edges(spark, root))


def approx_transitivity(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_transitivity(tables.follow_edges(spark, root))


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_vertices(tables.follow_edges(spark, root))


def approx_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_degree_quantiles(_graph(spark, root).degrees)


def approx_top_followees(spark: SparkSession, root: str) -> DataFrame:
    return A.top_followees(tables.follow_edges(spark, root))


def k_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return K.core_numbers(_graph(spark, root))


def k_truss_numbers(spark: SparkSession, root: str) -> DataFrame:
    return K.truss_numbers(_graph(spark, root))


def spam_account_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scores every account for spam; writes the scores and the held-out AUC to tables."""
    accounts = tables.table(spark, root, "accounts")
    features = materialize(Sp.account_features(accounts, tables.follow_edges(spark, root)), "account-features")
    scores, auc = Sp.score_accounts(features)
    out = new_work_path(spark, "spam-scores")
    scores.write.parquet(out)
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.parquet(new_work_path(spark, "spam-auc"))
    return spark.read.parquet(out)


def triad_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the 16 directed triad types over all triples of ids in the follow table."""
    return Di.triad_census(tables.follow_edges(spark, root))


def follow_back_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Scores each new one-way follow in the feed for being followed back; writes the
    scored examples and the held-out AUC to tables. Returns
    ``(src, dst, event_at, label, score)``."""
    follows = tables.follow_edges(spark, root, "src", "dst", "followed_at")
    data = materialize(Fb.follow_back_features(follows, tables.follow_changes(spark, root)), "follow-back-features")
    scored, auc = Mo.out_of_fold_scores(data, Fb.FEATURES, ["src", "dst", "event_at"])
    out = new_work_path(spark, "follow-back-scores")
    scored.write.parquet(out)
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.parquet(new_work_path(spark, "follow-back-auc"))
    return spark.read.parquet(out)
