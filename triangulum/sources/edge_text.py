"""Edge-list text: distributed readers and writers.

Readers accept either a path of text files (``read_*``) or a DataFrame that already holds one
raw line per row (``parse_*``), such as a table of crawled lines. Lines are split into tokens
on runs of whitespace, so tabs, spaces and leading blanks are all accepted. Ids that do not
parse fail the job: a silently dropped edge would change every count downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.functions.tokens import fail_if, id_value, tokens

EDGE_COLUMNS = ("src", "dst")
DEGREE_COLUMNS = ("src", "dst", "src_degree", "dst_degree")


def _strict_id(tok: Column, line: Column) -> Column:
    parsed = id_value(tok)
    return fail_if(
        parsed.isNull(),
        F.concat(F.lit("not a 64-bit vertex id in edge line: "), F.substring(line, 1, 200)),
        parsed,
    )


def _barrier(*cols: Column) -> Column:
    """Emit ``cols`` through a one-row generator.

    Later filters on the parsed columns would otherwise be pushed below the parse with the
    whole parsing expression inlined once per reference, re-running the tokenizer several
    times per line; a filter cannot be pushed below a generator that produces its columns.
    """
    return F.inline(F.array(F.struct(*cols)))


def parse_edge_lines(lines: DataFrame, line: str = "line", *, exact: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Edges ``(src, dst)`` from a column of raw lines.

    Lenient (default): every line with at least two tokens gives its first two tokens; later
    tokens are ignored. ``exact=True``: only lines of exactly two tokens are read. Shorter
    lines give no row. Repeats, reversed pairs and self-pairs are kept, one row per line.
    A read line whose first or second token is not a 64-bit integer fails the job.
    ``keep`` names input columns to carry along, such as a line id.
    """
    n = F.size("_t")
    t = lines.select(_barrier(*[F.col(k) for k in keep], tokens(line).alias("_t"), F.col(line).alias("_line")))
    parsed = (t.where((n == 2) if exact else (n >= 2))
              .select(*keep, _strict_id(F.get("_t", 0), F.col("_line")).alias("src"),
                      _strict_id(F.get("_t", 1), F.col("_line")).alias("dst")))
    return parsed.select(_barrier(*[F.col(c) for c in parsed.columns]))


def parse_degree_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Edge-degree rows ``(src, dst, src_degree, dst_degree)`` from raw lines.

    Lines with under four tokens are skipped; the first four tokens of every other line are
    read as 64-bit integers and degrees are trusted as written. A bad token fails the job.
    """
    t = lines.select(_barrier(tokens(line).alias("_t"), F.col(line).alias("_line")))
    parsed = (t.where(F.size("_t") >= 4)
              .select(*[_strict_id(F.get("_t", i), F.col("_line")).alias(name)
                        for i, name in enumerate(DEGREE_COLUMNS)]))
    return parsed.select(_barrier(*[F.col(c) for c in DEGREE_COLUMNS]))


def _text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Distributed scan of whitespace-separated edge files: lines with 2+ tokens."""
    return parse_edge_lines(_text(spark, path))


def read_edge_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Distributed scan of edge files keeping only lines of exactly two tokens."""
    return parse_edge_lines(_text(spark, path), exact=True)


def read_edge_degrees(spark: SparkSession, path: str) -> DataFrame:
    """Scan degree-annotated edge files written by :func:`write_edge_degrees`."""
    return parse_degree_lines(_text(spark, path))


def edge_degree_lines(edge_degrees: DataFrame) -> DataFrame:
    """Format edge-degree rows as ``src<TAB>dst src_degree dst_degree`` lines."""
    return edge_degrees.select(
        F.format_string("%d\t%d %d %d", *[F.col(c) for c in DEGREE_COLUMNS]).alias("line")
    )


def write_edge_degrees(edge_degrees: DataFrame, path: str) -> None:
    """Write edge-degree rows as text lines into a new folder; fails if it exists."""
    edge_degree_lines(edge_degrees).write.mode("errorifexists").text(path)


def triangle_count_line(count: DataFrame, label: str | None = "Result") -> DataFrame:
    """The one-line text form of a triangle count: ``label<TAB>n``, or bare ``n``."""
    n = F.col("triangles").cast("string")
    line = n if label is None else F.concat(F.lit(label), F.lit("\t"), n)
    return count.select(line.alias("line"))


def write_triangle_count(count: DataFrame, path: str, label: str | None = "Result") -> None:
    """Write a one-row triangle count as a single one-line text file in a new folder."""
    triangle_count_line(count, label).coalesce(1).write.mode("errorifexists").text(path)
