"""Accounts cut off by a leaving one, against removing each account in turn."""

import numpy as np
import pytest

from conftest import edges_df
from triangulum.operators.cut_off import cut_off_accounts


def pieces(near, vertices):
    left = set(vertices)
    while left:
        stack, size = [left.pop()], 0
        while stack:
            found = near[stack.pop()] & left
            left -= found
            stack += found
            size += 1
        yield size


def plain(pairs):
    near = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    out = {}
    for v in near:
        group, stack = {v}, [v]
        while stack:
            new = near[stack.pop()] - group
            group |= new
            stack += new
        sizes = list(pieces(near, group - {v}))
        out[v] = sum(sizes) - max(sizes, default=0)
    return out


@pytest.mark.parametrize("seed, n, m", [(1, 60, 62), (2, 90, 130), (3, 40, 30)])
def test_equals_removing_each_account(spark, seed, n, m):
    rng = np.random.default_rng(seed)
    pairs = [(int(a) - 20, int(b) - 20) for a, b in rng.integers(0, n, (m, 2))]
    pairs += [(-20, 500 + i) for i in range(12)]                      # many know one account only
    pairs += [(600 + i, 601 + i) for i in range(40)] + [(640, 5)]     # a long path
    pairs += [(700, 701), (701, 702), (702, 700), (702, 703), (900, 900)]
    got = {r.vertex: r.cut_off for r in cut_off_accounts(edges_df(spark, [*pairs, pairs[0][::-1], (None, 1)])).collect()}
    assert got == plain(pairs)


def test_accounts_without_neighbors(spark):
    assert [tuple(r) for r in cut_off_accounts(edges_df(spark, [(1, 1), (None, 2)])).collect()] == [(1, 0)]
    assert cut_off_accounts(edges_df(spark, [(None, 2)])).count() == 0
