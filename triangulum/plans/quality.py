"""Table-level data-quality reports and cleaning jobs for edge files and follow rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.operators import quality as Q
from triangulum.session import new_work_path
from triangulum.sources import tables


def edge_line_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl file, how the lenient and strict readers treat its lines."""
    return Q.edge_line_report(tables.edge_lines(spark, root))


def upload_line_status(spark: SparkSession, root: str) -> DataFrame:
    return Q.line_status(tables.upload_lines(spark, root),
                         keep=("line_id", "upload_id", "uploader_id", "line"))


def upload_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: edge, skipped and bad lines, and whether to accept it."""
    return Q.upload_report(upload_line_status(spark, root))


def ingest_uploads(status: DataFrame, edge_out: str, quarantine_out: str) -> None:
    """Write edge lines to an edge table and bad lines, with their raw text, to quarantine.

    Never fails on a bad line. The status is computed once per write; both writes read the
    same input, and each is committed on its own by Spark's output committer.
    """
    (status.where(F.col("status") == "edge").select("src", "dst")
     .write.mode("errorifexists").parquet(edge_out))
    (status.where(F.col("status") == "bad").select("line_id", "upload_id", "line")
     .write.mode("errorifexists").parquet(quarantine_out))


def ingest_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse uploaded lines into an edge table and a quarantine table; returns each line's
    status with the parsed ids."""
    status = upload_line_status(spark, root)
    ingest_uploads(status, new_work_path(spark, "upload-edges"), new_work_path(spark, "upload-quarantine"))
    return status.select("line_id", "upload_id", "status", "src", "dst")


def follow_edge_quality_report(spark: SparkSession, root: str) -> DataFrame:
    follows = tables.follow_edges(spark, root, "src", "dst", "followed_at", "loaded_at", "client")
    return Q.follow_quality(follows, tables.accounts(spark, root))


def dangling_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return Q.dangling_endpoints(tables.follow_edges(spark, root), tables.accounts(spark, root))


def repeated_follows(spark: SparkSession, root: str) -> DataFrame:
    return Q.repeated_follows(tables.follow_edges(spark, root, "src", "dst", "followed_at"))


def deduplicate_follow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean follow table and a quarantine of rejected rows; returns the clean
    table read back."""
    follows = tables.follow_edges(spark, root, "src", "dst", "followed_at", "loaded_at", "client")
    clean_out, quarantine_out = new_work_path(spark, "follows-clean"), new_work_path(spark, "follows-rejected")
    Q.clean_follows(follows).write.mode("errorifexists").parquet(clean_out)
    Q.rejected_follows(follows).write.mode("errorifexists").parquet(quarantine_out)
    return spark.read.parquet(clean_out)
