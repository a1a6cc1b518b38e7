"""Small worked examples for jobs on saved wedges, separate graphs, follow periods and influence."""

import datetime as dt

import numpy as np

from triangulum.operators import history, influence
from triangulum.operators.numbering import number_keys
from triangulum.operators.separate_graphs import triangles_per_graph
from triangulum.operators.triangles import wedges_of


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def test_wedges_are_all_pairs_of_a_list(spark):
    lists = spark.createDataFrame([(1, [4, 2, 3]), (5, [6]), (7, [])], "vertex bigint, out array<bigint>")
    assert rows(wedges_of(lists)) == [(1, 2, 3), (1, 2, 4), (1, 3, 4)]


def test_graphs_are_counted_apart(spark):
    triangle = [(1, 2), (2, 3), (3, 1), (1, 3), (2, 2)]
    edges = [(10, *e) for e in triangle] + [(20, 1, 2), (20, 2, 3)] + [(30, 3, 1)] + [(40, 5, 5)]
    df = spark.createDataFrame(edges, "upload bigint, src bigint, dst bigint")
    assert rows(triangles_per_graph(df, "upload")) == [(10, 3, 1), (20, 2, 0), (30, 1, 0)]


def test_numbers_have_no_gaps_and_keep_the_order(spark):
    ids = [2 ** 62, -5, 7, 7, 0, 100, -2 ** 62, *range(200, 300)]
    got = rows(number_keys(spark.createDataFrame([(i,) for i in ids], "id bigint"), "id"))
    assert got == [(i, n) for n, i in enumerate(sorted(set(ids)))]


def test_follow_periods(spark):
    follows = spark.createDataFrame([(1, 2, day(2)), (1, 2, day(1)), (3, 4, day(1)), (5, 5, day(1))],
                                    "src bigint, dst bigint, followed_at timestamp")
    feed = [(1, 1, 2, "follow", day(3)),      # followed already
            (2, 1, 2, " UNFOLLOW", day(4)),
            (3, 1, 2, "unfollow", day(5)),    # not followed any more
            (4, 1, 2, "follow", day(6)),
            (5, 6, 7, "unfollow", day(3)),    # never followed
            (6, 6, 7, "follow", day(4)),
            (7, 6, 7, "unfollow", day(4))]    # ends as it starts
    changes = spark.createDataFrame([(*r, day(9)) for r in feed],
                                    "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp")
    got = {(r.src, r.dst, r.followed_at, r.unfollowed_at) for r in history.follow_periods(follows, changes).collect()}
    assert got == {(1, 2, day(1), day(4)), (1, 2, day(6), None), (3, 4, day(1), None)}


def test_closing_delay_is_last_minus_second_edge(spark):
    follows = spark.createDataFrame(
        [(1, 2, day(1)), (2, 3, day(3)), (3, 1, day(9)), (1, 3, day(5, 23)), (4, 5, day(1)), (None, 1, day(1))],
        "src bigint, dst bigint, followed_at timestamp")
    assert rows(history.triangle_closing_delays(follows)) == [(2, 1)]


def test_influence_solves_its_equation(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 1), (5, 2), (1, 6)]
    df = spark.createDataFrame([*pairs, (1, 2), (3, 3), (None, 4)], "src bigint, dst bigint")
    passed = np.full((6, 6), 1 / 6)
    for src in {s for s, _ in pairs}:
        followed = [d for s, d in pairs if s == src]
        passed[:, src - 1] = [followed.count(i + 1) / len(followed) for i in range(6)]
    want = np.linalg.solve(np.eye(6) - 0.85 * passed, np.full(6, 0.15 / 6))
    got = [score for _, score in rows(influence.account_influence(df))]
    np.testing.assert_allclose(got, want, rtol=1e-5)
    assert rows(influence.account_influence(df.where("false"))) == []


def test_influence_settles_early_in_closed_circles(spark, monkeypatch):
    # Accounts that only follow each other pass differences back and forth for about 90 rounds if nothing is mixed.
    written, keep = [], influence.Rounds.keep
    monkeypatch.setattr(influence.Rounds, "keep", lambda self, df: written.append(1) or keep(self, df))
    df = spark.createDataFrame([(1, 2), (2, 1), (3, 4), (4, 3), (5, 1), (6, 1), (6, 5)], "src bigint, dst bigint")
    got = dict(rows(influence.account_influence(df)))
    assert len(written) < 45
    for account, received in ((1, got[2] + got[5] + got[6] / 2), (2, got[1]), (3, got[4]), (4, got[3]), (5, got[6] / 2), (6, 0)):
        np.testing.assert_allclose(got[account], 0.15 / 6 + 0.85 * received, rtol=1e-6)
