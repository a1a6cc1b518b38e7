"""Maximal cliques against trying every set of accounts."""

from itertools import combinations

import numpy as np
import pytest

from conftest import edges_df
from triangulum.operators.cliques import maximal_cliques


def plain(pairs):
    near = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    level = {frozenset((a, b)) for a in near for b in near[a]}
    while level:
        grown = {c | {v} for c in level for v in set.intersection(*(near[u] for u in c))}
        yield from (tuple(sorted(c)) for c in level if len(c) > 2 and not set.intersection(*(near[u] for u in c)))
        level = grown


@pytest.mark.parametrize("n, m", [(14, 60), (40, 300), (300, 200)])
def test_equals_growing_every_set(spark, n, m):
    rng = np.random.default_rng(n)
    pairs = [(int(a) - 9, int(b) - 9) for a, b in rng.integers(0, n, (m, 2))]
    pairs += [(-9, i) for i in range(-9, n - 9)]                      # one account is known to all
    pairs += list(combinations(range(0, 5), 2)) + list(combinations(range(100, 109), 2)) + [(200, 201), (201, 202)]
    got = [(tuple(r.members), r.size) for r in maximal_cliques(edges_df(spark, [*pairs, pairs[0][::-1], (None, 1)])).collect()]
    assert sorted(got) == sorted((c, len(c)) for c in plain(pairs))


def test_no_triangle_no_clique(spark):
    assert maximal_cliques(edges_df(spark, [(1, 2), (2, 3), (3, 3), (None, 1)])).count() == 0
