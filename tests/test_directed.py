"""Directed statistics against brute force over all vertex triples of small random graphs."""

import itertools
import random
from math import comb

from conftest import edges_df
from triangulum.operators import directed as Di

# Triad types by a representative arc set on vertices A, B, C.
REPRESENTATIVES = {
    "003": [], "012": ["AB"], "102": ["AB", "BA"], "021D": ["BA", "BC"], "021U": ["AB", "CB"],
    "021C": ["AB", "BC"], "111D": ["AB", "BA", "CB"], "111U": ["AB", "BA", "BC"],
    "030T": ["AB", "BC", "AC"], "030C": ["AB", "BC", "CA"], "201": ["AB", "BA", "BC", "CB"],
    "120D": ["BA", "BC", "AC", "CA"], "120U": ["AB", "CB", "AC", "CA"], "120C": ["AB", "BC", "AC", "CA"],
    "210": ["AB", "BC", "CB", "AC", "CA"], "300": ["AB", "BA", "BC", "CB", "AC", "CA"],
}


def classify(arcs, x, y, z):
    present = {(p, q) for p, q in itertools.permutations((x, y, z), 2) if (p, q) in arcs}
    for kind, rep in REPRESENTATIVES.items():
        for perm in itertools.permutations((x, y, z)):
            name = dict(zip("ABC", perm))
            if {(name[a], name[b]) for a, b in rep} == present:
                return kind
    raise AssertionError(present)


def random_follows(seed, n=9, m=30):
    rng = random.Random(seed)
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    return rows + [(0, v) for v in range(1, n)] + [(3, 3), (None, 4)]


def test_directed_statistics_match_brute_force(spark):
    for seed in range(3):
        rows = random_follows(seed)
        arcs = {(s, d) for s, d in rows if s is not None and d is not None and s != d}
        ids = sorted({v for r in rows if None not in r for v in r})
        census = {k: 0 for k in REPRESENTATIVES}
        cycles = transitive = 0
        for x, y, z in itertools.combinations(ids, 3):
            census[classify(arcs, x, y, z)] += 1
            for a, b, c in itertools.permutations((x, y, z)):
                transitive += (a, b) in arcs and (b, c) in arcs and (a, c) in arcs
            cycles += ((x, y) in arcs and (y, z) in arcs and (z, x) in arcs)
            cycles += ((x, z) in arcs and (z, y) in arcs and (y, x) in arcs)
        df = edges_df(spark, rows)
        got = {r["triad_type"]: int(r["triads"]) for r in Di.triad_census(df).collect()}
        assert got == census
        assert sum(got.values()) == comb(len(ids), 3)
        assert Di.cyclic_triangles(df).collect()[0][0] == cycles
        assert Di.transitive_triangles(df).collect()[0][0] == transitive
