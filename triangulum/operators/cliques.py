"""Maximal cliques: triangles grown until no further account knows everybody in the circle.

Circles are searched for around their lowest-ranked member, by degree and id, among its higher-ranked neighbors; these are few
even for celebrities. Such a circle may still lack a member of lower rank. If so, the search around that one has found a
circle that ends, in order of rank, with exactly the same accounts. So the tails of all circles are put beside the circles, and those that are also
a tail are left out: one grouping, in which no account's neighborhood has to be looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.triangles import Graph
from triangulum.session import materialize

ROWS = 10_000  # circles handed back to Spark at a time


def maximal_cliques(follows: DataFrame) -> DataFrame:
    """``(members, size)``: every set of three or more accounts, all joined to one another, that no other account could join.

    ``members`` ascend. Direction, repeats and self-follows are ignored, as are rows with a null endpoint.
    """
    graph = Graph(materialize(Graph.from_follows(follows).pairs, "pairs"))
    around = (graph.candidates().where("size(common) > 0").groupBy(F.col("src").alias("lowest"))
              .agg(F.collect_list(F.struct("dst", "common")).alias("near"))
              .select("lowest", F.col("near.dst").alias("vertices"), F.col("near.common").alias("higher")))
    found = materialize(around.mapInPandas(circles, "ranked array<bigint>"), "circles")
    tails = found.select("ranked", F.explode(F.sequence(F.lit(1), F.size("ranked") - 2)).alias("start"))
    members = F.array_sort(F.slice("ranked", F.col("start"), F.size("ranked")))
    return (tails.groupBy(members.alias("members")).agg(F.max("start").alias("start")).where("start = 1")
            .select("members", F.size("members").alias("size")))


def circles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The circles around each lowest-ranked member, in order of rank."""
    rows: list[list[int]] = []
    for batch in batches:
        for lowest, vertices, higher in zip(batch.lowest, batch.vertices, batch.higher):
            above = {int(v): set(map(int, h)) for v, h in zip(vertices, higher)}
            for circle in _maximal_sets(above):
                # Within a circle, each member has one fewer above it than the member before.
                rows.append([int(lowest), *sorted(circle, key=lambda v: -len(above.get(v, set()) & circle))])
                if len(rows) == ROWS:
                    yield pd.DataFrame({"ranked": rows})
                    rows = []
    if rows:
        yield pd.DataFrame({"ranked": rows})


def _maximal_sets(above: dict[int, set[int]]) -> Iterator[set[int]]:
    """Bron and Kerbosch's search; it skips the neighbors of the vertex that has most of them."""
    near: dict[int, set[int]] = {}
    for v, higher in above.items():
        near.setdefault(v, set()).update(higher)
        for w in higher:
            near.setdefault(w, set()).add(v)
    todo = [(set(), set(near), set())]
    while todo:
        circle, possible, done = todo.pop()
        if not possible:
            if not done:
                yield circle
            continue
        pivot = max(possible | done, key=lambda v: len(near[v] & possible))
        for v in possible - near[pivot]:
            todo.append((circle | {v}, possible & near[v], done & near[v]))
            possible.remove(v)
            done.add(v)
