"""Near names against the edit distance of all pairs."""

import numpy as np

from triangulum.operators.lookalikes import comparable, impersonating_accounts

SCHEMA = "account_id bigint, handle string, display_name string, verified boolean"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    letters = list("abé漢")
    def changed(name):
        name = list(name)
        for _ in range(rng.integers(0, 4)):
            at = int(rng.integers(0, len(name) + 1))
            name[at:at + int(rng.integers(0, 2))] = rng.choice(letters, rng.integers(0, 2))
        return "".join(name)
    models = ["".join(rng.choice(letters, n)) for n in [*range(1, 31), 9, 10, 24, 25, 26, 27, 60, 300]]
    rows = [(i, m, m[::-1], True) for i, m in enumerate(models)]
    rows += [(1000 + i, changed(models[i % len(models)]), changed(models[i % len(models)][::-1]), False) for i in range(400)]
    rows += [(5000, None, " ", False), (5001, "", None, True)]
    want = {(u[0], v[0], f, d) for u in rows if not u[3] for v in rows if v[3] for f, x, y in (("handle", u[1], v[1]), ("display_name", u[2], v[2]))
            if x and y and x != " " and abs(len(x) - len(y)) < 3 and (d := edits(x, y)) <= (1 if len(y) < 10 else 2)}
    got = [tuple(r) for r in impersonating_accounts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_case_spacing_and_accents_do_not_matter(spark):
    rows = [(1, "x", "  José  Pérez Oliva", True), (2, "y", "JOSÉ pérez  oliva ", False), (3, "zz", "somebody else", False)]
    got = sorted(tuple(r) for r in impersonating_accounts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(2, 1, "display_name", 0), (2, 1, "handle", 1)]
    assert spark.createDataFrame([(None,), (" \t",), ("Ａ  b",)], "n string").select(comparable("n")).collect() == [(None,), (None,), ("a b",)]
