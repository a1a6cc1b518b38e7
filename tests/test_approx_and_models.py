"""Approximate estimators against exact values, and held-out quality of the models."""

import datetime
import itertools
import random

from pyspark.sql import functions as F

from conftest import edges_df
from triangulum.operators import approx as A
from triangulum.operators import degrees as D
from triangulum.operators import follow_back as Fb
from triangulum.operators import models as Mo
from triangulum.operators import spam as Sp
from triangulum.operators import triangles as T
from triangulum.sources import tables


def dense_graph(seed=5, n=60, p=0.3):
    rng = random.Random(seed)
    return [(u, v) for u, v in itertools.combinations(range(n), 2) if rng.random() < p]


def test_sampled_triangle_estimate_is_unbiased(spark):
    # A small graph has about a thousand triangles, so single estimates spread widely;
    # their mean over seeds must still sit on the exact count.
    df = edges_df(spark, dense_graph())
    exact = T.count_triangles(df).collect()[0][0]
    estimates = [A.approx_triangles(df, 0.65, seed=s).collect()[0][0] for s in range(8)]
    assert all(abs(e - exact) <= 0.25 * exact for e in estimates)
    assert abs(sum(estimates) / len(estimates) - exact) <= 0.06 * exact
    assert A.approx_triangles(df, 1.0, seed=1).collect()[0][0] == exact


def test_sampled_triangle_estimate_on_the_follow_table(spark, data_dir):
    follows = tables.follow_edges(spark, f"{data_dir}/sf0.01")
    exact = T.count_triangles(follows).collect()[0][0]
    for seed in range(5):
        assert abs(A.approx_triangles(follows, seed=seed).collect()[0][0] - exact) <= 0.1 * exact
    transitivity = A.approx_transitivity(follows, seed=7).collect()[0][0]
    from triangulum.operators.metrics import global_clustering
    exact_t = global_clustering(T.Graph.from_follows(follows)).collect()[0]["transitivity"]
    assert abs(transitivity - exact_t) <= 0.05 * exact_t


def test_sketches(spark):
    rows = [(i, (i * 7) % 5000) for i in range(20000)] + [(None, 3)]
    df = edges_df(spark, rows)
    exact = len({v for r in rows for v in r if v is not None})
    est = A.approx_distinct_vertices(df).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact
    deg = D.vertex_degrees(edges_df(spark, dense_graph(n=80)))
    values = sorted(r["degree"] for r in deg.collect())
    n = len(values)
    for row in A.approx_degree_quantiles(deg).collect():
        ranks = [i for i, v in enumerate(values) if v == row["degree"]]
        assert any(abs(i + 1 - row["q"] * n) <= 0.01 * n + 1 for i in ranks)


def test_top_followees_are_exact(spark):
    rows = [(i, 0) for i in range(1, 300)] + [(i, 1) for i in range(2, 40)] + [(i, i + 1) for i in range(2, 1000)]
    rows += [(5, 0), (0, 0), (None, 0)]
    got = {r["account_id"]: r["followers"] for r in A.top_followees(edges_df(spark, rows)).collect()}
    pairs = {(s, d) for s, d in rows if s is not None and s != d}
    counts = {}
    for _, d in pairs:
        counts[d] = counts.get(d, 0) + 1
    assert got == {d: c for d, c in counts.items() if c >= 0.01 * len(pairs)}


def test_out_of_fold_scores_never_see_their_label(spark):
    rng = random.Random(3)
    rows = [(i, float(i % 2), (i % 2) * 2.0 + rng.random(), rng.random()) for i in range(200)]
    rows += [(1000 + i, None, rng.random() * 3, rng.random()) for i in range(20)]
    data = spark.createDataFrame(rows, "id bigint, label double, f1 double, f2 double")
    scores, auc = Mo.out_of_fold_scores(data, ["f1", "f2"], ["id"])
    assert auc > 0.95
    assert scores.count() == 220 and scores.select("id").distinct().count() == 220


def test_spam_scores_have_held_out_auc(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    features = Sp.account_features(tables.table(spark, root, "accounts"), tables.follow_edges(spark, root))
    scores, auc = Sp.score_accounts(features)
    assert auc >= 0.85
    assert scores.count() == tables.accounts(spark, root).count()
    assert scores.where((F.col("spam_score") < 0) | (F.col("spam_score") > 1)).count() == 0


def test_follow_back_examples_are_one_way_at_follow_time(spark):
    follows = spark.createDataFrame([(2, 1, None)], "src bigint, dst bigint, followed_at timestamp")
    t = datetime.datetime(2025, 1, 1)
    # Made-up feed: 1->2 returns an existing follow (no example); 3->4 is returned later, and
    # that return is itself no example because 3->4 exists by then; 5->6 is never returned.
    changes = spark.createDataFrame([
        (1, 1, 2, "follow", t, t), (2, 3, 4, "follow", t, t),
        (3, 4, 3, "follow", t + datetime.timedelta(hours=1), t + datetime.timedelta(hours=1)),
        (4, 5, 6, "follow", t, t)],
        "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp")
    got = {(r["src"], r["dst"]): r["label"] for r in Fb.follow_back_examples(follows, changes).collect()}
    assert got == {(3, 4): 1.0, (5, 6): 0.0}


def test_follow_back_features_know_nothing_of_later_events(spark):
    rng = random.Random(8)
    day = lambda n: datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=n)
    # A made-up snapshot and feed.
    snapshot = [(a, b, day(-rng.randrange(1, 900))) for a in range(12) for b in range(12) if a != b and rng.random() < 0.15]
    feed = [(i, *rng.sample(range(12), 2), rng.choice(["follow", "follow", "unfollow"]), day(i * 3), day(i * 3)) for i in range(80)]
    now, want = {(a, b) for a, b, _ in snapshot}, {}
    for _, u, v, op, at, _ in feed:
        if op == "follow" and (v, u) not in now:
            near = lambda x: {a + b - x for a, b in now if x in (a, b)}
            followers = lambda x: sum(b == x for _, b in now)
            mutual = lambda x: sum((b, a) in now for a, b in now if b == x)
            want[u, v, at] = (followers(u), sum(a == u for a, _ in now), mutual(u), followers(v), mutual(v), len(near(u) & near(v)),
                              min(len(near(u)), len(near(v))))
        (now.add if op == "follow" else now.discard)((u, v))
    rows = Fb.follow_back_features(
        spark.createDataFrame(snapshot, "src bigint, dst bigint, followed_at timestamp"),
        spark.createDataFrame(feed, "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp")).collect()
    got = {(r.src, r.dst, r.event_at): (r.u_followers, r.u_following, r.u_mutual, r.v_followers, r.v_mutual, r.common, r.min_degree) for r in rows}
    assert got == want
