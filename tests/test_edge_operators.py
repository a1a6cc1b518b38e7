"""Edge and degree operators on a graph small enough to write out every expected row."""

import pytest

from conftest import edges_df
from triangulum.operators.degrees import edge_degrees, vertex_degrees, with_endpoint_degree
from triangulum.operators.edges import adjacency, distinct_edges

# 1 and 2 follow each other, 2 is followed by all, 3 also follows itself, -4 only follows itself.
FOLLOWS = [(1, 2), (1, 2), (2, 1), (3, 2), (5, 2), (3, 3), (-4, -4), (5, 3), (None, 2), (1, None), (None, None)]


@pytest.fixture(scope="module")
def follows(spark):
    return edges_df(spark, FOLLOWS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_distinct_edges_keep_direction_and_loops(follows):
    assert rows(distinct_edges(follows)) == [(-4, -4), (1, 2), (2, 1), (3, 2), (3, 3), (5, 2), (5, 3)]


def test_adjacency_is_sorted_and_holds_a_loop_once(follows):
    assert rows(adjacency(follows)) == [(-4, [-4]), (1, [2]), (2, [1, 3, 5]), (3, [2, 3, 5]), (5, [2, 3])]


def test_degrees(follows):
    assert rows(vertex_degrees(follows)) == [(-4, 1), (1, 1), (2, 3), (3, 3), (5, 2)]


def test_endpoint_degrees(follows):
    assert rows(with_endpoint_degree(follows)) == [
        (-4, -4, 1), (1, 2, 3), (2, 1, 1), (2, 3, 3), (2, 5, 2), (3, 2, 3), (3, 3, 3), (3, 5, 2), (5, 2, 3), (5, 3, 3)]
    assert rows(with_endpoint_degree(follows, "src"))[:3] == [(-4, -4, 1), (1, 2, 1), (2, 1, 3)]
    assert rows(edge_degrees(follows))[:3] == [(-4, -4, 1, 1), (1, 2, 1, 3), (2, 1, 3, 1)]
