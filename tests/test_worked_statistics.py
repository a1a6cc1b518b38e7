"""Graph statistics and quality reports with every expected row written out."""

import datetime as dt

import pytest

from conftest import edges_df
from triangulum.operators import metrics, quality
from triangulum.operators.triangles import Graph, triangles_per_vertex_of
from triangulum.plans.graph_jobs import reconcile_crawl_with_follows


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def day(n):
    return dt.datetime(2024, 5, n)


@pytest.fixture(scope="module")
def graph(spark):
    """A triangle 1, 2, 3 with 4 hanging from 3; 9 only follows itself."""
    return Graph.from_follows(edges_df(spark, [(1, 2), (2, 1), (3, 2), (1, 3), (4, 3), (4, 3), (9, 9), (None, 1)]))


def test_degrees_and_ranks(graph):
    assert rows(metrics.degree_distribution(graph.degrees)) == [(1, 2), (2, 2), (3, 1)]
    assert rows(metrics.top_by(graph.degrees, "degree", 3)) == [(1, 3, 3), (2, 1, 2), (3, 2, 2)]
    assert rows(metrics.top_by(triangles_per_vertex_of(graph), "triangles", 2)) == [(1, 1, 1), (2, 2, 1)]


def test_neighborhoods(graph):
    assert rows(metrics.average_neighbor_degree(graph)) == [(1, 2, 2.5), (2, 2, 2.5), (3, 3, pytest.approx(5 / 3)), (4, 1, 3.0)]
    assert rows(metrics.edge_jaccard(graph)) == [(1, 2, 1, 3, pytest.approx(1 / 3)), (1, 3, 1, 4, 0.25), (2, 3, 1, 4, 0.25), (3, 4, 0, 4, 0.0)]
    assert rows(metrics.clustering_by_degree_bucket(graph)) == [(1, 3, pytest.approx(7 / 9), 3)]
    assert rows(metrics.triangle_participation(graph)) == [(5, 3, 0.6)]


def test_follow_table_reports(spark):
    follows = spark.createDataFrame(
        [(1, 2, day(1), day(1)), (1, 2, day(1), day(1)), (1, 2, day(5), day(5)), (2, 1, day(1), day(2)),
         (3, 3, day(1), day(1)), (None, 1, day(1), day(1)), (1, 8, day(1), day(9))],
        "src bigint, dst bigint, followed_at timestamp, loaded_at timestamp")
    accounts = spark.createDataFrame([(1,), (2,), (3,), (4,)], "account_id bigint")
    assert quality.follow_quality(follows, accounts).first().asDict() == {
        "rows": 7, "null_endpoint": 1, "self_follows": 1, "exact_repeats": 1, "repeated_pairs": 2,
        "reciprocal_pairs": 2, "dangling": 1, "late": 1}
    assert rows(quality.dangling_endpoints(follows, accounts)) == [(8, 0, 1)]
    assert rows(quality.repeated_follows(follows)) == [(1, 2, 3, day(1), day(5), 2)]


def test_edges_missing_on_either_side(spark, tmp_path):
    edges_df(spark, [(1, 2), (3, 2), (5, 5), (None, 7)]).write.parquet(f"{tmp_path}/follow_edges.parquet")
    lines = [(0, "2\t1"), (1, "4 1 99"), (2, "1 4"), (3, "6"), (4, "8 8"), (5, "")]
    spark.createDataFrame(lines, "line_id bigint, line string").write.parquet(f"{tmp_path}/edge_lines.parquet")
    assert rows(reconcile_crawl_with_follows(spark, str(tmp_path))) == [(1, 4, "crawl"), (2, 3, "follows")]
