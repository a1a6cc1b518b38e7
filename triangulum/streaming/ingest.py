"""Ingest crawl files into an edge table as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from triangulum.sources.edge_text import parse_edge_lines

EDGE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def edge_line_stream(spark: SparkSession, landing: str, pattern: str = "*",
                     files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw crawl lines from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(EDGE_LINE_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_edge_lines(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      pattern: str = "*", files_per_batch: int | None = None) -> None:
    """Parse every landed line with 2+ tokens into ``(line_id, src, dst)`` rows appended to
    the Parquet table ``table``; processes what has landed, then stops.

    The file sink commits each micro-batch in its own log, and the checkpoint records which
    files were read, so a run started again after a stop resumes where it stopped and never
    writes a line twice. Readers of ``table`` see committed batches only.
    """
    lines = edge_line_stream(spark, landing, pattern, files_per_batch)
    edges = parse_edge_lines(lines, keep=("line_id",))
    query = (edges.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
