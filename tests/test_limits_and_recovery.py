"""Long feeds, other time zones, long paths, stopped merges and extreme graphs."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from triangulum.operators.components import component_labels
from triangulum.operators.metrics import average_clustering, degree_assortativity, pairs_among
from triangulum.operators.subgraphs import triangles_by_year
from triangulum.operators.triangles import Graph

UTC = datetime.timezone.utc
START = datetime.datetime(2025, 1, 1, tzinfo=UTC)
CHANGES = "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp"


def triangles(pairs):
    edges = {(min(p), max(p)) for p in pairs if p[0] != p[1]}
    return sum((a, c) in edges and (b, c) in edges for a, b in edges for c in range(b + 1, 9))


def test_years_are_utc_years(spark):
    at = datetime.datetime(2023, 12, 31, 23, 30, tzinfo=UTC)
    follows = spark.createDataFrame([(1, 2, at), (2, 3, at), (3, 1, at)], "src bigint, dst bigint, followed_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        assert [tuple(r) for r in triangles_by_year(follows).collect()] == [(2023, 3, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_long_path_is_one_component(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (5000, 5000), (None, 7000)], "a bigint, b bigint")
    labels = dict(map(tuple, component_labels(edges).collect()))
    assert labels == {**{i: 0 for i in range(1000)}, 5000: 5000}


def test_extreme_graphs(spark):
    follows = lambda rows: spark.createDataFrame(rows, "src bigint, dst bigint")
    assert tuple(degree_assortativity(Graph.from_follows(follows([(1, 2), (2, 3), (3, 1)]))).first()) == (3, None)
    assert average_clustering(Graph.from_follows(follows([(1, None)]))).first().vertices == 0
    assert spark.range(1).select(pairs_among(F.lit(300_000_003))).first()[0] == 300_000_003 * 300_000_002 // 2
