"""Loading the follow-graph tables from a folder of Parquet files.

Each loader selects only the columns its callers use, so the scan's read schema is pruned
and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """The table ``name`` for a stream reader, whether it is stored as one file or as a folder of files.

    A stream takes a plain path for a folder; a pattern, such as this one, may match a file as well.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def follow_edges(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Follow rows; by default only ``src`` and ``dst``."""
    return table(spark, root, "follow_edges").select(*(columns or ("src", "dst")))


def accounts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return table(spark, root, "accounts").select(*(columns or ("account_id",)))


def edge_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "edge_lines")


def upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "upload_lines")


def follow_changes(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "follow_changes")
