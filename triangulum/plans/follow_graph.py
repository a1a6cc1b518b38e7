"""Table-level entry points: each takes a session and the folder holding the tables.

These are the functions a scheduled job calls. They read the follow tables with pruned
columns, run the operators and return a lazy DataFrame; the jobs among them also write
their text output under a fresh path in the shared work folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.operators import degrees as D
from triangulum.operators import edges as E
from triangulum.operators import triangles as T
from triangulum.plans import jobs
from triangulum.session import new_work_path
from triangulum.sources import tables
from triangulum.sources import edge_text
from triangulum.sources.edge_text import parse_edge_lines


# ---- readers of crawled edge lines -------------------------------------------------------

def read_edge_list(spark: SparkSession, root: str) -> DataFrame:
    """Lenient scan of the crawled lines: first two tokens of every line with 2+ tokens."""
    return parse_edge_lines(tables.edge_lines(spark, root))


def read_edge_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Strict scan of the crawled lines: only lines of exactly two tokens."""
    return parse_edge_lines(tables.edge_lines(spark, root), exact=True)


def annotate_edge_degrees(spark: SparkSession, root: str) -> DataFrame:
    """The degree job over the crawled lines; returns the written file's typed rows."""
    out = new_work_path(spark, "edge-degrees")
    jobs.annotate_edge_degrees(tables.edge_lines(spark, root), out)
    return jobs.degree_file_rows(spark, out)


def read_edge_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Writes the degree file of the crawled lines, then reads it back into typed columns."""
    return annotate_edge_degrees(spark, root)


def count_triangles_by_degree_job(spark: SparkSession, root: str) -> DataFrame:
    """Crawled lines → degree file → ``Result<TAB>n``; returns the written count."""
    return jobs.count_by_degree_job(spark, tables.edge_lines(spark, root),
                                    new_work_path(spark, "work"), new_work_path(spark, "count"))


def count_triangles_from_degree_file(spark: SparkSession, root: str) -> DataFrame:
    """The counting program alone, over a degree file built from the crawled lines."""
    degree_path = new_work_path(spark, "edge-degrees")
    jobs.annotate_edge_degrees(tables.edge_lines(spark, root), degree_path)
    return jobs.count_from_degree_file(spark, degree_path, new_work_path(spark, "count"))


def count_triangles_by_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Two-token crawled lines → bare count line; returns the written count."""
    return jobs.count_by_id_job(spark, tables.edge_lines(spark, root), new_work_path(spark, "count"))


# ---- follow table operators --------------------------------------------------------------

def _follows(spark: SparkSession, root: str) -> DataFrame:
    return tables.follow_edges(spark, root)


def symmetrize(spark: SparkSession, root: str) -> DataFrame:
    return E.symmetrize(_follows(spark, root))


def canonicalize(spark: SparkSession, root: str) -> DataFrame:
    return E.canonicalize(_follows(spark, root))


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.distinct_edges(_follows(spark, root))


def adjacency(spark: SparkSession, root: str) -> DataFrame:
    return E.adjacency(_follows(spark, root))


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    return D.vertex_degrees(_follows(spark, root))


def with_endpoint_degree(spark: SparkSession, root: str) -> DataFrame:
    return D.with_endpoint_degree(_follows(spark, root), "dst")


def edge_degrees(spark: SparkSession, root: str) -> DataFrame:
    return D.edge_degrees(_follows(spark, root))


def orient_by_degree(spark: SparkSession, root: str) -> DataFrame:
    return T.Graph.from_follows(_follows(spark, root)).oriented().select("src", "dst")


def wedges(spark: SparkSession, root: str) -> DataFrame:
    return T.wedges(_follows(spark, root))


def close_wedges(spark: SparkSession, root: str) -> DataFrame:
    return T.close_wedges(_follows(spark, root))


def closing_edge_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.closing_edge_counts(_follows(spark, root))


def total_triangles(spark: SparkSession, root: str) -> DataFrame:
    return T.total_triangles(T.closing_edge_counts(_follows(spark, root)))


def count_triangles_by_degree(spark: SparkSession, root: str) -> DataFrame:
    return T.count_triangles_by_degree(D.edge_degrees(_follows(spark, root)))


def count_triangles_by_id(spark: SparkSession, root: str) -> DataFrame:
    return T.count_triangles_by_id(_follows(spark, root))


def count_follow_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: exact number of triangles of the follow graph."""
    return T.count_triangles(_follows(spark, root))


def list_triangles(spark: SparkSession, root: str) -> DataFrame:
    return T.list_triangles(_follows(spark, root))


def triangles_per_vertex(spark: SparkSession, root: str) -> DataFrame:
    return T.triangles_per_vertex(_follows(spark, root))


def edge_support(spark: SparkSession, root: str) -> DataFrame:
    return T.edge_support(_follows(spark, root))


# ---- writers -----------------------------------------------------------------------------

def write_edge_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Writes the follow graph's edge-degree lines to a new folder; returns them read back."""
    out = new_work_path(spark, "edge-degree-lines")
    edge_text.write_edge_degrees(D.edge_degrees(_follows(spark, root)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Writes the count as ``Result<TAB>n`` and as bare ``n``, each in its own folder."""
    labeled, bare = new_work_path(spark, "count-labeled"), new_work_path(spark, "count-bare")
    jobs.write_count_forms(T.count_triangles(_follows(spark, root)), labeled, bare)
    return jobs.count_lines(spark, labeled, bare)


def export_canonical_edge_list(spark: SparkSession, root: str) -> DataFrame:
    """Writes ``u v`` lines, ``u < v``; returns ``(src, dst, line)`` read back."""
    out = new_work_path(spark, "canonical-edges")
    jobs.export_canonical_edge_list(_follows(spark, root), out)
    t = F.split(F.col("value"), " ")
    return spark.read.text(out).select(t[0].cast("bigint").alias("src"), t[1].cast("bigint").alias("dst"),
                                       F.col("value").alias("line"))


def restart_triangle_count_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Restart-safe count into a fresh output folder (a rerun with the same folder is a no-op)."""
    return jobs.restartable_count(spark, _follows(spark, root), new_work_path(spark, "restartable-count"))
