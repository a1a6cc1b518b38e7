"""Merging groups against a sequential union, and rows that name erased accounts."""

import datetime as dt

import numpy as np
import pytest

from triangulum.operators.erasure import erase_accounts
from triangulum.operators.merges import component_merges

SCHEMA = "src bigint, dst bigint, followed_at timestamp"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(int(n))


def one_by_one(follows):
    first = {}
    for s, d, at in follows:
        if s is not None and d is not None and s != d:
            first[min(s, d), max(s, d)] = min(at, first.get((min(s, d), max(s, d)), at))
    group = {v: {v} for pair in first for v in pair}
    for at, a, b in sorted((at, *pair) for pair, at in first.items()):
        if group[a] is not group[b]:
            yield a, b, at, len(group[a]), len(group[b])
            both = group[a] | group[b]
            group.update(dict.fromkeys(both, both))


@pytest.mark.parametrize("bits, days", [(5, 5), (4, 300), (16, 20)])
def test_merges_equal_a_sequential_union(spark, bits, days):
    rng = np.random.default_rng(bits)
    ends = rng.integers(-40, 40, (90, 2)) * 2 ** 50
    ends[::4, 0] = 7  # one account takes part in many follows
    follows = [(int(a), int(b), day(n)) for (a, b), n in zip(ends, rng.integers(0, days, 90))]
    follows += [(b, a, day(3)) for a, b, _ in follows[:9]] + [(5, 5, day(0)), (None, 1, day(0)), (2, None, day(0))]
    got = [tuple(r) for r in component_merges(spark.createDataFrame(follows, SCHEMA), bits).collect()]
    assert sorted(got) == sorted(one_by_one(follows))


def test_no_edge_merges_nothing(spark):
    assert component_merges(spark.createDataFrame([(1, 1, day(0)), (None, 2, day(0))], SCHEMA)).count() == 0


def test_rows_naming_an_erased_account_go(spark):
    erased = spark.createDataFrame([(12,), (-7,), (-2 ** 63,), (0,), (None,), (12,)], "vertex bigint")
    rows = [(1, 12, "gone by id"), (1, 7, "not the id -7"), (None, None, None), (3, 4, "x"), (3, 4, "x"), (-7, 1, "gone too")]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint, _row string")
    kept = erase_accounts(edges, erased, ["src", "dst"])
    assert kept.columns == ["src", "dst", "_row"]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, rows[1:5]))

    gone = ["12", "a0012b", "1 -12,5", "+7", "9223372036854775808", "000", "12.5"]
    stay = ["120", "112", "", None, "1 2", "99999999999999999999912", "١٢", "2e"]
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(gone + stay)] + [(12, "1")], "owner bigint, line string")
    assert sorted(r.owner for r in erase_accounts(lines, erased, text="line").collect()) == sorted([*range(7, 15), 12])
    assert sorted(r.owner for r in erase_accounts(lines, erased, ["owner"], "line").collect()) == [7, 8, 9, 10, 11, 13, 14]
    assert erase_accounts(lines, erased.where("false"), ["owner"], "line").count() == 16
