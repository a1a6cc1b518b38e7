"""Directed views of the follow relation: follower counts, reciprocity, directed triangles.

Directed pairs are the distinct ``(src, dst)`` rows with both ends present and ``src != dst``.
Directed triangle statistics reuse the undirected machinery: each undirected edge carries a
two-bit direction flag, the degree orientation carries the flags along, and the out-neighbor
lists become maps from neighbor to flag. Intersecting the maps' keys finds each triangle once
together with the directions of its three sides, so no triangle is ever joined back to the
edge table.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triangulum.operators.edges import drop_null_endpoints
from triangulum.operators.metrics import edges_with_degrees, one_row, pairs_among
from triangulum.operators.triangles import Graph, attributed_triangles, edge_support_of

FORWARD, BACKWARD, MUTUAL = 1, 2, 3


def directed_pairs(follows: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with both ends present and ``src != dst``."""
    return drop_null_endpoints(follows).where(F.col("src") != F.col("dst")).distinct()


def dyads(follows: DataFrame) -> DataFrame:
    """``(a, b, flag)`` per connected pair, ``a < b``: bit 1 is ``a→b``, bit 2 is ``b→a``."""
    p = directed_pairs(follows)
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    bit = F.when(F.col("src") < F.col("dst"), F.lit(FORWARD)).otherwise(F.lit(BACKWARD))
    return (p.select(a.alias("a"), b.alias("b"), bit.alias("bit"))
            .groupBy("a", "b").agg(F.bit_or("bit").alias("flag")))


def follower_following_counts(follows: DataFrame) -> DataFrame:
    """``(account_id, followers, following, mutual)`` per id in a kept row."""
    d = dyads(follows)
    f = F.col("flag")
    per_end = d.select(F.inline(F.array(
        F.struct(F.col("a").alias("account_id"),
                 (f.bitwiseAND(BACKWARD) > 0).cast("int").alias("in_"),
                 (f.bitwiseAND(FORWARD) > 0).cast("int").alias("out"), (f == MUTUAL).cast("int").alias("mut")),
        F.struct(F.col("b").alias("account_id"),
                 (f.bitwiseAND(FORWARD) > 0).cast("int").alias("in_"),
                 (f.bitwiseAND(BACKWARD) > 0).cast("int").alias("out"), (f == MUTUAL).cast("int").alias("mut")))))
    return per_end.groupBy("account_id").agg(
        F.sum("in_").cast("bigint").alias("followers"), F.sum("out").cast("bigint").alias("following"),
        F.sum("mut").cast("bigint").alias("mutual"))


def reciprocity(follows: DataFrame) -> DataFrame:
    """One row: ``pairs``, ``reciprocated``, ``reciprocity`` and ``mutual_edges``."""
    d = dyads(follows)
    mutual = F.col("flag") == MUTUAL
    agg = d.agg(F.coalesce(F.sum(F.when(mutual, 2).otherwise(1)), F.lit(0)).cast("bigint").alias("pairs"),
                F.coalesce(F.sum(F.when(mutual, 2).otherwise(0)), F.lit(0)).cast("bigint").alias("reciprocated"))
    return agg.select("pairs", "reciprocated",
                      F.when(F.col("pairs") > 0, F.col("reciprocated") / F.col("pairs")).alias("reciprocity"),
                      (F.col("reciprocated") / 2).cast("bigint").alias("mutual_edges"))


def mutual_follow_triangles(follows: DataFrame) -> DataFrame:
    """One row: ``edges`` (pairs following each other) and their ``triangles``."""
    mutual = dyads(follows).where(F.col("flag") == MUTUAL).select("a", "b")
    g = Graph.from_edges(mutual)
    edges = g.edges.agg(F.count(F.lit(1)).alias("edges"))
    return one_row(edges, g.count()).select("edges", "triangles")


def _reverse(flag: Column) -> Column:
    return F.shiftleft(flag.bitwiseAND(FORWARD), 1).bitwiseOR(F.shiftright(flag.bitwiseAND(BACKWARD), 1))


def directed_triangles(follows: DataFrame) -> DataFrame:
    """Every triangle once as ``(u, v, w, f_uv, f_uw, f_vw)``, ``u < v < w`` in degree rank.

    ``f_xy`` has bit 1 when ``x→y`` is a follow and bit 2 when ``y→x`` is.
    """
    d = dyads(follows)
    t = attributed_triangles(Graph.from_edges(d.select("a", "b")),
                             d.select("a", "b", F.col("flag").alias("x")), swap=_reverse)
    return t.select("u", "v", "w", F.col("x_uv").alias("f_uv"), F.col("x_uw").alias("f_uw"),
                    F.col("x_vw").alias("f_vw"))


def _arc(names: tuple[str, str]) -> Column:
    """1 when the follow ``names[0] → names[1]`` exists, from rank-ordered flag columns."""
    order = {"u": 0, "v": 1, "w": 2}
    p, q = names
    lo, hi = sorted((p, q), key=order.get)
    flag = F.col(f"f_{lo}{hi}")
    bit = FORWARD if p == lo else BACKWARD
    return (flag.bitwiseAND(bit) > 0).cast("int")


def cycle_count() -> Column:
    """Directed 3-cycles of a triangle row: ``u→v→w→u`` and ``u→w→v→u``."""
    return (_arc(("u", "v")) * _arc(("v", "w")) * _arc(("w", "u"))
            + _arc(("u", "w")) * _arc(("w", "v")) * _arc(("v", "u")))


def transitive_count() -> Column:
    """Ordered triples ``(x, y, z)`` of a triangle row with ``x→y``, ``y→z`` and ``x→z``."""
    terms = [_arc((x, y)) * _arc((y, z)) * _arc((x, z)) for x, y, z in permutations("uvw")]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def cyclic_triangles(follows: DataFrame) -> DataFrame:
    """One row ``cycles``: directed 3-cycles, a set with both rotations counting 2."""
    return directed_triangles(follows).agg(
        F.coalesce(F.sum(cycle_count()), F.lit(0)).cast("bigint").alias("cycles"))


def transitive_triangles(follows: DataFrame) -> DataFrame:
    """One row ``transitive``: ordered feed-forward triples ``a→b, b→c, a→c``."""
    return directed_triangles(follows).agg(
        F.coalesce(F.sum(transitive_count()), F.lit(0)).cast("bigint").alias("transitive"))


TRIAD_TYPES = ["003", "012", "102", "021D", "021U", "021C", "111D", "111U",
               "030T", "030C", "201", "120D", "120U", "120C", "210", "300"]


def _rel(flag: Column, lower: bool) -> Column:
    """The dyad seen from one end: ``out``, ``in`` or ``mut``; ``lower`` is true for the
    endpoint the flag's forward bit starts from."""
    fwd = (flag == FORWARD) if lower else (flag == BACKWARD)
    return F.when(flag == MUTUAL, F.lit("mut")).when(fwd, F.lit("out")).otherwise(F.lit("in"))


def _center_type(r1: Column, r2: Column) -> Column:
    """Type of the open triad whose center has dyads of kinds ``r1`` and ``r2``."""
    pair = F.array_sort(F.array(r1, r2))
    return (F.when(pair == F.array(F.lit("out"), F.lit("out")), "021D")
            .when(pair == F.array(F.lit("in"), F.lit("in")), "021U")
            .when(pair == F.array(F.lit("in"), F.lit("out")), "021C")
            .when(pair == F.array(F.lit("in"), F.lit("mut")), "111D")
            .when(pair == F.array(F.lit("mut"), F.lit("out")), "111U")
            .otherwise("201"))


def triad_census(follows: DataFrame) -> DataFrame:
    """The 16-type directed triad census ``(triad_type, triads)`` over all triples of the
    ids named by follow rows with both ends present.

    Triads are never enumerated one by one. Open two-dyad triads are counted per center
    from its numbers of out-, in- and mutual neighbors, minus the center pairs that a
    triangle closes; one-dyad triads per dyad as the ids joined to neither end; closed
    triads are classified per triangle from the direction flags of its sides; ``003`` is
    the remainder of ``C(n, 3)``.
    """
    kept = drop_null_endpoints(follows)
    n = kept.select(F.explode(F.array("src", "dst")).alias("v")).distinct().agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"))
    d = dyads(follows)
    f = F.col("flag")
    ends = d.select(F.inline(F.array(
        F.struct(F.col("a").alias("vertex"), _rel(f, True).alias("rel")),
        F.struct(F.col("b").alias("vertex"), _rel(f, False).alias("rel")))))
    per_vertex = ends.groupBy("vertex").agg(
        F.count(F.when(F.col("rel") == "out", 1)).alias("o"), F.count(F.when(F.col("rel") == "in", 1)).alias("i"),
        F.count(F.when(F.col("rel") == "mut", 1)).alias("m"))
    o, i, m = F.col("o"), F.col("i"), F.col("m")
    open_all = per_vertex.agg(
        F.sum(pairs_among(o)).alias("021D"), F.sum(pairs_among(i)).alias("021U"), F.sum(o * i).alias("021C"),
        F.sum(m * i).alias("111D"), F.sum(m * o).alias("111U"), F.sum(pairs_among(m)).alias("201"))

    t = directed_triangles(follows)
    fu, fv, fw = F.col("f_uv"), F.col("f_uw"), F.col("f_vw")
    centers = t.select(F.explode(F.array(
        _center_type(_rel(fu, True), _rel(fv, True)),
        _center_type(_rel(fu, False), _rel(fw, True)),
        _center_type(_rel(fv, False), _rel(fw, False)))).alias("type"))
    closed_centers = centers.groupBy().pivot("type", ["021D", "021U", "021C", "111D", "111U", "201"]).count()
    mutual = (fu == MUTUAL).cast("int") + (fv == MUTUAL).cast("int") + (fw == MUTUAL).cast("int")
    # With one mutual dyad, the third vertex r sends to both ends, receives from both, or
    # one of each.
    def r_all(kind: str) -> Column:
        return (F.when(fu == MUTUAL, (_rel(fv, False) == kind) & (_rel(fw, False) == kind))
                .when(fv == MUTUAL, (_rel(fu, False) == kind) & (_rel(fw, True) == kind))
                .otherwise((_rel(fu, True) == kind) & (_rel(fv, True) == kind)))

    r_out, r_in = r_all("out"), r_all("in")
    kind = (F.when(mutual == 3, "300").when(mutual == 2, "210")
            .when(mutual == 1, F.when(r_out, "120D").when(r_in, "120U").otherwise("120C"))
            .otherwise(F.when(cycle_count() > 0, "030C").otherwise("030T")))
    closed = t.select(kind.alias("type")).groupBy().pivot("type", ["030T", "030C", "120D", "120U", "120C", "210", "300"]).count()

    g = Graph.from_edges(d.select("a", "b"))
    sizes = edges_with_degrees(g).join(edge_support_of(g), ["a", "b"]).join(d, ["a", "b"])
    outside = F.col("da") + F.col("db") - F.col("support")
    one_dyad = sizes.agg(F.sum(F.when(F.col("flag") != MUTUAL, -outside)).alias("_012"),
                         F.sum(F.when(F.col("flag") == MUTUAL, -outside)).alias("_102"),
                         F.count(F.when(F.col("flag") != MUTUAL, 1)).alias("_n012"),
                         F.count(F.when(F.col("flag") == MUTUAL, 1)).alias("_n102"))

    closed_c = closed_centers.select(*[F.col(c).alias(f"c{c}") for c in ["021D", "021U", "021C", "111D", "111U", "201"]])
    r = one_row(n, open_all, closed_c, closed, one_dyad)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,0)")

    counts = {
        "012": z("_n012") * F.col("n") + z("_012"), "102": z("_n102") * F.col("n") + z("_102"),
        **{c: z(c) - z(f"c{c}") for c in ["021D", "021U", "021C", "111D", "111U", "201"]},
        **{c: z(c) for c in ["030T", "030C", "120D", "120U", "120C", "210", "300"]},
    }
    nn = F.col("n")
    total = nn * (nn - 1) * (nn - 2) / 6
    others = counts["012"]
    for c in TRIAD_TYPES[2:]:
        others = others + counts[c]
    counts["003"] = total - others
    rows = F.array(*[F.struct(F.lit(c).alias("triad_type"), counts[c].cast("decimal(38,0)").alias("triads"))
                     for c in TRIAD_TYPES])
    return r.select(F.inline(rows))
