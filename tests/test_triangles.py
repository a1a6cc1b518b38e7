"""Operators on small hand-built graphs, checked against values worked out by hand."""

import itertools
import random

from pyspark.sql import functions as F

from conftest import edges_df
from triangulum.operators import degrees as D
from triangulum.operators import edges as E
from triangulum.operators import triangles as T

# A sample graph of 14 vertices, 19 undirected edges (11 given in both directions), 7 triangles.
SAMPLE = [(0, 1), (0, 2), (1, 2), (2, 0), (0, 3), (3, 0), (1, 3), (3, 1), (2, 6), (2, 5), (5, 2),
          (5, 6), (6, 4), (4, 6), (4, 5), (7, 8), (8, 7), (9, 7), (7, 10), (10, 7), (8, 10), (10, 8),
          (9, 13), (13, 9), (9, 12), (12, 9), (12, 13), (13, 11), (12, 11), (11, 12)]
B = 2 ** 32


def count(spark, pairs):
    return T.count_triangles(edges_df(spark, pairs)).collect()[0]["triangles"]


def test_sample_graph(spark):
    df = edges_df(spark, SAMPLE)
    assert T.count_triangles(df).collect()[0][0] == 7
    assert T.count_triangles_by_id(df).collect()[0][0] == 7
    assert T.count_triangles_by_degree(D.edge_degrees(df)).collect()[0][0] == 7
    assert T.count_triangles_by_wedges(df).collect()[0][0] == 7
    deg = dict(D.vertex_degrees(df).collect())
    assert deg[2] == 4 and {v for v, d in deg.items() if d == 2} == {3, 4, 8, 10, 11}
    assert D.edge_degrees(df).count() == 38
    oriented = set(map(tuple, T.Graph.from_follows(df).oriented().select("src", "dst").collect()))
    assert oriented == {(0, 1), (0, 2), (1, 2), (3, 0), (3, 1), (4, 5), (4, 6), (5, 2), (5, 6), (6, 2),
                        (7, 9), (8, 7), (8, 10), (9, 12), (9, 13), (10, 7), (11, 12), (11, 13), (12, 13)}
    assert set(map(tuple, T.close_wedges(df).collect())) == {
        (0, 1, 2), (3, 0, 1), (4, 5, 6), (5, 2, 6), (8, 7, 10), (9, 12, 13), (11, 12, 13)}
    closing = {(a, b): n for a, b, n in T.closing_edge_counts(df).collect()}
    assert closing[(12, 13)] == 2 and sum(closing.values()) == 7 and len(closing) == 19


def test_edge_cases(spark):
    assert count(spark, []) == 0
    assert count(spark, [(1, 2), (2, 3)]) == 0
    assert count(spark, [(1, 2), (2, 3), (3, 4), (4, 1)]) == 0
    assert count(spark, list(itertools.combinations(range(5), 2))) == 10
    assert count(spark, [(0, i) for i in range(1, 101)]) == 0
    assert count(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (2, 3)]) == 1
    assert count(spark, [(-3, -2), (-2, -1), (-1, -3)]) == 1
    assert count(spark, [(1, 1), (1, 2)]) == 0
    assert count(spark, [(1, 1), (1, 2), (1, 3), (2, 3)]) == 1
    assert count(spark, [(B + 1, B + 2), (B + 2, B + 3), (B + 3, B + 1)]) == 1
    assert count(spark, [(0, B + 2), (0, B + 3), (B + 2, 10), (B + 3, 11), (2, 3)]) == 0
    assert count(spark, [(1, 2), (1, 3), (2, 3), (1, None)]) == 1


def test_degrees_count_loops_once(spark):
    df = edges_df(spark, [(1, 1), (1, 2), (1, 2), (2, 1), (None, 5)])
    assert dict(D.vertex_degrees(df).collect()) == {1: 2, 2: 1}


def test_symmetrize_and_canonicalize(spark):
    df = edges_df(spark, [(1, 2), (2, 1), (3, 3), (4, None)])
    assert sorted(map(tuple, E.symmetrize(df).collect())) == [(1, 2), (1, 2), (2, 1), (2, 1), (3, 3), (3, 3)]
    assert sorted(map(tuple, E.canonicalize(df).collect())) == [(1, 2), (1, 2), (3, 3)]


def test_orient_by_degree_filters_without_swapping(spark):
    rows = spark.createDataFrame([(2, 1, 1, 1)], "src bigint, dst bigint, src_degree bigint, dst_degree bigint")
    assert T.orient_by_degree(rows).count() == 0


def brute_force(pairs):
    adj = {}
    for u, v in pairs:
        if u is None or v is None or u == v:
            continue
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return sum(1 for a, b, c in itertools.combinations(sorted(adj), 3)
               if b in adj[a] and c in adj[a] and c in adj[b])


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    for trial in range(4):
        n = rng.randint(5, 30)
        pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(0, 120))]
        pairs += [(0, v) for v in range(1, n)]  # a hub joined to every vertex
        expected = brute_force(pairs)
        df = edges_df(spark, pairs)
        assert T.count_triangles(df).collect()[0][0] == expected
        assert T.count_triangles_by_wedges(df).collect()[0][0] == expected
        assert T.list_triangles(df).count() == expected
        assert T.triangles_per_vertex(df).agg(F.coalesce(F.sum("triangles"), F.lit(0))).collect()[0][0] == 3 * expected
        assert (T.edge_support(df).agg(F.coalesce(F.sum("support"), F.lit(0))).collect()[0][0]) == 3 * expected


def test_hot_vertex_split_matches_plain_join(spark):
    # A hub with far more edges than the hot-vertex limit, plus many cold vertices.
    from triangulum.operators.skew import join_on_vertex
    rows = spark.createDataFrame([(i, 0 if i % 3 else i % 50) for i in range(3000)], "src bigint, dst bigint")
    table = spark.createDataFrame([(v, v * 10) for v in range(50)], "vertex bigint, attr bigint")
    hot = spark.createDataFrame([(0,)], "vertex bigint")
    got = sorted(map(tuple, join_on_vertex(rows, "dst", table, hot).collect()))
    want = sorted(map(tuple, rows.join(table, rows.dst == table.vertex).select("src", "dst", "attr").collect()))
    assert got == want
