"""Vector search, near-duplicate vectors and web archives against plain recounts."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from triangulum.llm.near_vectors import near_vectors
from triangulum.llm.top_products import best_products, top_products
from triangulum.llm.warc import LoserTree, read_captures, write_captures

SCHEMA = "vec_id bigint, embedding array<float>, key int, label int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, 1)
                                  for i, v in enumerate(rows)], SCHEMA)


ODD = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]


def test_top_products_are_exact_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 8)).astype("f4") * rng.choice([0.1, 1, 3], (400, 1))
    x[100:140] = x[0]
    rows = top_products(vectors(spark, [*x, *ODD]), F.col("vec_id") % 20 == 0, k=20).collect()
    whole = np.floor(64 * x.astype(float))
    for q in range(0, 400, 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        got = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert got == [(n + 1, i, int(score[i])) for n, i in enumerate(order)]
    assert top_products(vectors(spark, []), F.col("vec_id") % 20 == 0).count() == 0


def test_norm_buckets_prune_without_losing_a_result():
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(6000, 16)) * 64 * np.exp(rng.normal(size=(6000, 1))))
    rows, ids, scores = best_products(np.arange(40), x[:40], np.arange(6000), x, 20)
    for q in range(40):
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(6000), -score)) if i != q][:20]
        assert ids[rows == q].tolist() == order and scores[rows == q].tolist() == score[order].tolist()


def test_buckets_without_a_candidate_are_passed_over(spark):
    x = [[100, 0, 0, 0], *[[70, 71, 0, 0]] * 1023, *[[0, 0, 95, 0]] * 1000]
    rows = top_products(vectors(spark, np.array(x) / 64), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(n, n, 7000) for n in range(1, 21)]


def test_near_vectors_find_links_and_leave_others_alone(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 32))
    x[200:400] = x[:200] + 0.15 * rng.normal(size=(200, 32))
    x[400:440] = x[0]
    rows = {r.vec_id: r for r in near_vectors(vectors(spark, [*x, *ODD, [0.0] * 32])).collect()}
    unit = x.astype("f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([rows[i].n_links for i in range(600)])
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
    assert rows[400].component_id == 0 and rows[439].n_links == rows[400].n_links >= 40
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(600, 606))
    assert near_vectors(vectors(spark, [])).count() == 0


def test_archives_give_back_every_page_in_capture_order(spark, tmp_path):
    # Made-up pages: copies, a short copy, missing values, a URL with a line break.
    long = "<p>" + "é" * 80 + "</p>"
    pages = [(5, "http://b.example.com/x", long), (2, "http://a.example.com/y", long), (9, None, long), (3, "http://b.example.com/x", "short"),
             (4, "http://b.example.com/x", "short"), (7, "http://a.example.com/a b\r\nX: 1", None), (8, "no url", "")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("id", F.lit("extra"))
    index = write_captures(table.repartition(3), str(tmp_path / "archives"), F.timestamp_seconds("page_id"))
    order = [(r.url_key, r.captured, r.id) for r in index.collect()]
    assert order == sorted(order) and len(order) == len(pages)
    rows = {r.id: r for r in read_captures(index).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        row = rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if html == long and page != 2 else ("response", None))
        assert row.payload == (None if row.refers_to else data)
    assert read_captures(write_captures(table.limit(0), str(tmp_path / "none"), F.timestamp_seconds("page_id"))).count() == 0


def test_repeated_and_missing_page_ids_give_one_record_a_row(spark, tmp_path):
    long = "<p>" + "a" * 200 + "</p>"  # made up
    pages = [(1, "u", long), (1, "u", long), (2, "u", "x"), (2, "u", "y"), (None, "u", long), (None, "u", "z"), (None, "u", "z")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    index = write_captures(table.repartition(2), str(tmp_path / "archives"), F.timestamp_seconds("page_id"))
    got = [(r.id, r.refers_to, r.payload and r.payload.decode()) for r in read_captures(index).collect()]
    want = [(1, None, long), (1, None, long), (2, None, "x"), (2, None, "y"), (None, 1, None), (None, None, "z"), (None, None, "z")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_loser_tree_merges_runs():
    rng = np.random.default_rng(4)
    for n in range(9):
        runs = [sorted(rng.integers(0, 50, rng.integers(0, 9)).tolist()) for _ in range(n)]
        assert list(LoserTree(runs)) == sorted(x for run in runs for x in run)
