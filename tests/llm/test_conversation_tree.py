"""The tree of openings against one built turn by turn."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from triangulum.llm.conversation_tree import opening_tree


def plain_tree(conversations):
    """``conversations`` maps an id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows)


# 14 bits keep few counters, so that many single nodes look shared; with 9, these often lie below nodes known to be single.
@pytest.mark.parametrize("counter_bits", [9, 14, 23])
def test_tree_equals_a_plain_one(spark, counter_bits):
    rng = np.random.default_rng(1)
    # Made-up turns.
    conversations = {c: [(str(rng.choice(["user", "bot", ""])), "é" * int(rng.integers(0, 3))) for _ in range(rng.integers(0, 6))]
                     for c in rng.choice(200_000, 300, replace=False).tolist()}
    for c in range(-20, 0):
        conversations[c] = [("user", "hello"), ("bot", "漢字 hello"), *[("user", f"{c} {i}") for i in range(7)]]
    rows = [(c, None if not i else i, r or None, t or None, "x", 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no key", "x", 0)],
                                  "conv_id bigint, turn int, role string, text string, conv string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    got = sorted(tuple(r) for r in opening_tree(turns, ids, counter_bits=counter_bits).collect())
    assert got == plain_tree(conversations)


def test_no_conversation_no_tree(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert opening_tree(turns).count() == 0
