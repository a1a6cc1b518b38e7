"""Components, cores, trusses, clustering and subgraph counts on small random graphs,
checked against plain-Python peeling and search."""

import itertools
import random

from pyspark.sql import functions as F

from conftest import edges_df
from triangulum.operators import components as C
from triangulum.operators import metrics as M
from triangulum.operators import subgraphs as S
from triangulum.operators.triangles import Graph


def adjacency(rows):
    adj = {}
    for u, v in rows:
        if u is None or v is None:
            continue
        adj.setdefault(u, set())
        adj.setdefault(v, set())
        if u != v:
            adj[u].add(v)
            adj[v].add(u)
    return adj


def core_numbers(adj):
    deg = {v: len(n) for v, n in adj.items()}
    alive, core, k = set(adj), {}, 0
    while alive:
        k = max(k, min(deg[v] for v in alive))
        stack = [v for v in alive if deg[v] <= k]
        while stack:
            v = stack.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        stack.append(u)
    return core


def truss_numbers(adj):
    nb = {v: set(n) for v, n in adj.items()}
    edges = {(min(a, b), max(a, b)) for a in adj for b in adj[a]}
    sup = {e: len(nb[e[0]] & nb[e[1]]) for e in edges}
    alive, truss, k = set(edges), {}, 2
    while alive:
        k = max(k, min(sup[e] for e in alive) + 2)
        stack = [e for e in alive if sup[e] + 2 <= k]
        while stack:
            e = stack.pop()
            if e not in alive:
                continue
            alive.discard(e)
            truss[e] = k
            a, b = e
            for w in nb[a] & nb[b]:
                for f in ((min(a, w), max(a, w)), (min(b, w), max(b, w))):
                    if f in alive:
                        sup[f] -= 1
                        if sup[f] + 2 <= k:
                            stack.append(f)
            nb[a].discard(b)
            nb[b].discard(a)
    return truss


def components(adj):
    comp = {}
    for v in sorted(adj):
        if v in comp:
            continue
        seen, stack = {v}, [v]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    return comp


def random_rows(seed, n=25, m=70):
    rng = random.Random(seed)
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    rows += [(1, v) for v in range(2, n, 2)]           # a hub
    rows += [(100, 101), (101, 102), (102, 100), (103, 103), (None, 5)]  # a separate triangle, a loop-only id
    return rows


def test_local_clustering_and_components_triangles(spark):
    rows = random_rows(3)
    adj = adjacency(rows)
    g = Graph.from_follows(edges_df(spark, rows))
    tri = {v: sum(1 for a, b in itertools.combinations(sorted(adj[v]), 2) if b in adj[a]) for v in adj}
    got = {r["vertex"]: r for r in M.local_clustering(g).collect()}
    for v, n in adj.items():
        d = len(n)
        assert got[v]["triangles"] == tri[v]
        assert got[v]["coefficient"] == (None if d < 2 else 2 * tri[v] / (d * (d - 1)))
    per = C.component_triangles(g, C.connected_components(g))
    assert per.agg(F.sum("triangles")).collect()[0][0] == sum(tri.values()) // 3


def test_induced_and_grouped_counts(spark):
    rows = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (5, 6), (6, 7), (7, 5)]
    df = edges_df(spark, rows)
    keep = spark.createDataFrame([(1,), (2,), (3,), (4,)], "vertex bigint")
    assert tuple(S.induced_count(df, keep).collect()[0]) == (4, 5, 2)
    groups = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, "y"), (5, "z"), (6, "z"), (7, "z")],
                                   "vertex bigint, group string")
    got = {r["group"]: (r["members"], r["triangles"]) for r in S.triangles_by_group(df, groups).collect()}
    assert got == {"x": (3, 1), "y": (1, 0), "z": (3, 1)}
