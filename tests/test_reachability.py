"""Strong components, distances, arrivals and squares against plain searches."""

import datetime as dt

import numpy as np
import pytest

from conftest import edges_df
from triangulum.operators import strong_components
from triangulum.operators.arrival import earliest_arrival
from triangulum.operators.squares import squares_per_vertex
from triangulum.operators.strong_components import strongly_connected_components


def reach(pairs, start):
    seen, stack = {start}, [start]
    while stack:
        v = stack.pop()
        for s, d in pairs:
            if s == v and d not in seen:
                seen.add(d)
                stack.append(d)
    return seen


def plain_components(pairs):
    vertices = {v for p in pairs for v in p}
    reached = {v: reach(pairs, v) for v in vertices}
    return {v: min(u for u in reached[v] if v in reached[u]) for v in vertices}


@pytest.mark.parametrize("n", [40, 70])
def test_strong_components_equal_mutual_reach(spark, n):
    rng = np.random.default_rng(n)
    pairs = {(int(a), int(b)) for a, b in rng.integers(-30, 30, (n, 2))}
    rows = [*pairs, *list(pairs)[:5], (None, 1), (2, None)]
    got = {r.vertex: r.component for r in strongly_connected_components(edges_df(spark, rows)).collect()}
    assert got == plain_components(pairs)


def test_no_follow_no_component(spark):
    assert strongly_connected_components(edges_df(spark, [(None, 1)])).count() == 0


def test_long_cycle_and_path_take_few_rounds(spark, monkeypatch):
    written = []
    keep = strong_components.Rounds.keep
    monkeypatch.setattr(strong_components.Rounds, "keep", lambda self, df: written.append(1) or keep(self, df))
    cycle = [(i, (i + 1) % 1000) for i in range(1000)]
    path = [(2000 + i, 2001 + i) for i in range(40)]
    got = {r.vertex: r.component for r in strongly_connected_components(edges_df(spark, [*cycle, *path, (5, 2000)])).collect()}
    assert all(got[i] == 0 for i in range(1000)) and all(got[i] == i for i in range(2000, 2041))
    assert len(written) < 100, len(written)


def distances(pairs):
    """Ordered pairs of different vertices within 1, 2, ... steps."""
    after = {v: {d for s, d in pairs if s == v} for p in pairs for v in p}
    balls, counts = {v: {v} for v in after}, []
    while True:
        balls = {v: ball.union(*(balls[u] for u in after[v])) for v, ball in balls.items()}
        counts.append(sum(len(b) - 1 for b in balls.values()))
        if len(counts) > 1 and counts[-1] == counts[-2]:
            return counts[:-1]


def test_posts_travel_only_along_follows_that_hold(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(n)
    rng = np.random.default_rng(4)
    periods = [(int(a), int(b), day(int(f)), None if n == 0 else day(int(f + n)))
               for a, b, f, n in np.stack([*rng.integers(0, 60, (2, 150)), rng.integers(0, 40, 150), rng.integers(0, 9, 150)], 1) if a != b]
    authors = [0, 1, 2]
    best = dict.fromkeys(authors, day(-1))
    for _ in range(60):  # more than the longest path
        for src, dst, start, end in periods:
            at = max(start, best[dst]) if dst in best else None
            if at and (end is None or at < end) and (src not in best or at < best[src]):
                best[src] = at
    df = spark.createDataFrame(periods, "src bigint, dst bigint, followed_at timestamp, unfollowed_at timestamp")
    got = earliest_arrival(df, spark.createDataFrame([(a,) for a in [*authors, None, 0]], "vertex bigint")).collect()
    assert {r.vertex: r.reached_at for r in got} == {v: t for v, t in best.items() if v not in authors}
    assert earliest_arrival(df, spark.createDataFrame([], "vertex bigint")).count() == 0


@pytest.mark.parametrize("n, m", [(9, 30), (60, 500)])
def test_squares_equal_plain_rings(spark, n, m):
    rng = np.random.default_rng(n)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, n, (m, 2))} | {(0, i) for i in range(n)}  # 0 knows everybody
    near = np.zeros((n, n), int)
    for a, b in pairs:
        if a != b:
            near[a, b] = near[b, a] = 1
    common = near @ near
    np.fill_diagonal(common, 0)
    want = (common * (common - 1) // 2).sum(1)  # each square once per corner and its opposite
    got = {r.vertex: r.squares for r in squares_per_vertex(edges_df(spark, [*pairs, (99, 99), (None, 1)])).collect()}
    assert got == {**dict(enumerate(want.tolist())), 99: 0}
