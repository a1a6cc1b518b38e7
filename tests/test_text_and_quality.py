"""Edge-line parsing, job outputs and quality reports on hand-written lines."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from triangulum.operators import quality as Q
from triangulum.plans import jobs
from triangulum.session import new_work_path
from triangulum.sources import edge_text

# Made-up edge-file lines covering separators, signs, extra tokens and short lines.
LINES = ["1 2", "1\t2", "1  2 ", "+1 -2", " 1 2", "1 2 9", "1 2 3 4", "", "  ", "7", "1,2"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, f"f{i % 2}", line) for i, line in enumerate(lines)],
                                 "line_id bigint, file_name string, line string")


def test_lenient_and_strict_readers(spark):
    df = lines_df(spark, LINES)
    lenient = sorted(map(tuple, edge_text.parse_edge_lines(df).collect()))
    strict = sorted(map(tuple, edge_text.parse_edge_lines(df, exact=True).collect()))
    assert lenient == sorted([(1, 2)] * 4 + [(1, -2), (1, 2), (1, 2)])
    assert strict == sorted([(1, 2)] * 4 + [(1, -2)])


@pytest.mark.parametrize("bad", ["# a comment", "1.5 2", "1e3 2", "9223372036854775808 1"])
def test_bad_ids_fail_the_lenient_reader(spark, bad):
    with pytest.raises((PySparkException, Py4JJavaError)):
        edge_text.parse_edge_lines(lines_df(spark, ["1 2", bad])).collect()


def test_line_status_never_fails(spark):
    # Made-up upload lines: a header, a comment, a byte-order mark, a decimal, a huge id.
    lines = ["source,target", "# note", "﻿1 2", "12.0 3", "99999999999999999999 1", "007 -3\r", "5"]
    got = [r["status"] for r in Q.line_status(lines_df(spark, lines), keep=("line_id",)).orderBy("line_id").collect()]
    assert got == ["skipped", "bad", "bad", "bad", "bad", "edge", "skipped"]


def test_degree_file_round_trip_and_count_line(spark):
    df = lines_df(spark, ["1\t2", "1\t3", "2\t3"])
    out = new_work_path(spark, "degrees")
    jobs.annotate_edge_degrees(df, out)
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["1\t2 2 2", "1\t3 2 2", "2\t1 2 2", "2\t3 2 2", "3\t1 2 2", "3\t2 2 2"]
    with pytest.raises(Exception):
        jobs.annotate_edge_degrees(df, out)
    count_out = new_work_path(spark, "count")
    assert jobs.count_from_degree_file(spark, out, count_out).collect()[0][0] == 1
    assert [r.value for r in spark.read.text(count_out).collect()] == ["Result\t1"]


def test_restartable_count_keeps_one_result(spark):
    follows = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src bigint, dst bigint")
    out = new_work_path(spark, "restartable")
    # A run that was stopped after its files were written but before they were published.
    spark.createDataFrame([("Result\t99",)], "value string").write.text(f"{out}-attempts/stopped")
    for _ in range(2):
        assert jobs.restartable_count(spark, follows, out).collect()[0][0] == 1
        lines = spark.read.option("recursiveFileLookup", "true").text(out).collect()
        assert [r.value for r in lines] == ["Result\t1"]


def test_text_file_pipeline_writes_the_sample_count(spark):
    from test_triangles import SAMPLE
    from triangulum.operators.degrees import edge_degrees
    from triangulum.operators.triangles import count_triangles_by_degree
    src = new_work_path(spark, "sample-edges")
    lines = [f"{u} {v}" for u, v in SAMPLE] + [""]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(src)
    edges = edge_text.read_edge_list(spark, src)
    assert edges.count() == 30 and edge_text.read_edge_pairs(spark, src).count() == 30
    degrees_out = new_work_path(spark, "sample-degrees")
    edge_text.write_edge_degrees(edge_degrees(edges), degrees_out)
    counted = count_triangles_by_degree(edge_text.read_edge_degrees(spark, degrees_out))
    out = new_work_path(spark, "sample-count")
    edge_text.write_triangle_count(counted, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["Result\t7"]
    bare = new_work_path(spark, "sample-bare")
    edge_text.write_triangle_count(counted, bare, label=None)
    assert [r.value for r in spark.read.text(bare).collect()] == ["7"]
