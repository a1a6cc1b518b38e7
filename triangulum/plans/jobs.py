"""Batch jobs that read edge files or tables and write text results.

Each job writes into a folder that must not exist yet, and fails instead of overwriting.
Intermediate files between two programs go under a fresh run-unique path, never a fixed one,
so a rerun never collides with what an earlier run left behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.operators.degrees import edge_degrees
from triangulum.operators.triangles import Graph, count_triangles_by_degree, count_triangles_by_id
from triangulum.sources import storage
from triangulum.sources.edge_text import (
    parse_degree_lines,
    parse_edge_lines,
    read_edge_degrees,
    triangle_count_line,
    write_edge_degrees,
    write_triangle_count,
)


def annotate_edge_degrees(lines: DataFrame, out: str, line: str = "line") -> None:
    """The degree program: raw edge lines to ``src<TAB>dst src_degree dst_degree`` lines.

    Lines with under two tokens are skipped; a bad id in a read line fails the job.
    """
    write_edge_degrees(edge_degrees(parse_edge_lines(lines, line)), out)


def count_from_degree_file(spark: SparkSession, degree_path: str, out: str) -> DataFrame:
    """The counting program: read a degree file, write ``Result<TAB>n`` to ``out``.

    Returns the one-row count, read back from what was written.
    """
    write_triangle_count(count_triangles_by_degree(read_edge_degrees(spark, degree_path)), out)
    return read_count(spark, out)


def count_by_degree_job(spark: SparkSession, lines: DataFrame, work: str, out: str) -> DataFrame:
    """Both programs chained: edge lines → degree file under ``work`` → count line in ``out``."""
    degree_path = f"{work.rstrip('/')}/edge-degrees-{uuid.uuid4().hex}"
    annotate_edge_degrees(lines, degree_path)
    return count_from_degree_file(spark, degree_path, out)


def count_by_id_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """The id-ordered program: only two-token lines are edges; writes the bare count."""
    write_triangle_count(count_triangles_by_id(parse_edge_lines(lines, exact=True)), out, label=None)
    return read_count(spark, out)


def read_count(spark: SparkSession, path: str) -> DataFrame:
    """Read a written count line, labeled or bare, back as one row ``triangles``."""
    t = F.split(F.trim(F.col("value")), "\t")
    return spark.read.text(path).select(F.element_at(t, -1).cast("bigint").alias("triangles"))


def write_count_forms(count: DataFrame, labeled_out: str, bare_out: str) -> None:
    """Write the count in both forms, each as a one-line file in its own folder."""
    count = count.cache()
    try:
        write_triangle_count(count, labeled_out, "Result")
        write_triangle_count(count, bare_out, None)
    finally:
        count.unpersist()


def restartable_count(spark: SparkSession, follows: DataFrame, out: str) -> DataFrame:
    """Degree-ordered count whose output survives being stopped and started again.

    Each run writes its result beside ``out``, in ``<out>-attempts``, and publishes it by one rename
    once the whole write has finished. What a stopped run left stays outside ``out``, and a run that
    finds a published result leaves it as it is, so ``out`` holds exactly one result line
    however often the job was stopped.
    """
    if not storage.committed(spark, out):
        attempt = f"{out.rstrip('/')}-attempts/{uuid.uuid4().hex}"
        write_triangle_count(Graph.from_follows(follows).count(), attempt)
        storage.move(spark, attempt, out)
    return read_count(spark, out)


def canonical_edge_lines(follows: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(src, dst, line)``, ``src < dst``, line ``"src dst"``."""
    pairs = Graph.from_follows(follows).edges
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"),
                        F.format_string("%d %d", "a", "b").alias("line"))


def export_canonical_edge_list(follows: DataFrame, out: str) -> None:
    """Write the cleaned undirected edge list as ``u v`` lines, ``u < v``, to a new folder."""
    canonical_edge_lines(follows).select("line").write.mode("errorifexists").text(out)


def degree_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a degree file."""
    return parse_degree_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def count_lines(spark: SparkSession, labeled: str, bare: str) -> DataFrame:
    """``(form, line)`` rows read back from the two count folders."""
    return (spark.read.text(labeled).select(F.lit("labeled").alias("form"), F.col("value").alias("line"))
            .unionByName(spark.read.text(bare).select(F.lit("bare").alias("form"),
                                                      F.col("value").alias("line"))))


__all__ = [
    "annotate_edge_degrees", "canonical_edge_lines", "count_by_degree_job", "count_by_id_job",
    "count_from_degree_file", "count_lines", "degree_file_rows", "export_canonical_edge_list",
    "read_count", "restartable_count", "triangle_count_line", "write_count_forms",
]
