"""Data-quality checks for edge files and the follow table.

Line checks classify raw lines without failing, so a bad upload is reported or quarantined
instead of stopping the pipeline. Per-file and per-upload reports are grouped aggregates with
partial aggregation, so one very large file is summed from per-task subtotals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.functions.tokens import id_value, tokens
from triangulum.operators.metrics import one_row
from triangulum.operators.skew import hot_vertices, join_on_vertex


def line_fields(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``n_tokens`` and the parsed first two tokens ``src``, ``dst``
    (null when absent or not a 64-bit id)."""
    t = tokens(line)
    return (lines.select(*keep, t.alias("_t"))
            .select(*keep, F.size("_t").alias("n_tokens"),
                    id_value(F.get("_t", 0)).alias("src"), id_value(F.get("_t", 1)).alias("dst")))


def line_status(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` + ``status`` (``edge``, ``skipped`` or ``bad``) + ``src``, ``dst`` of edge lines."""
    f = line_fields(lines, line, keep)
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    status = (F.when(F.col("n_tokens") < 2, F.lit("skipped"))
              .when(ok, F.lit("edge")).otherwise(F.lit("bad")))
    is_edge = status == "edge"
    return f.select(*keep, status.alias("status"), F.when(is_edge, F.col("src")).alias("src"),
                    F.when(is_edge, F.col("dst")).alias("dst"))


def edge_line_report(lines: DataFrame) -> DataFrame:
    """Per ``file_name``: lines, short, exact_two, extra, bad and self_pairs counts."""
    f = line_fields(lines, keep=("file_name",))
    n = F.col("n_tokens")
    two_plus = n >= 2
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()

    def cnt(cond):
        return F.count(F.when(cond, 1))

    return f.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), cnt(n < 2).alias("short"), cnt(n == 2).alias("exact_two"),
        cnt(n >= 3).alias("extra"), cnt(two_plus & ~ok).alias("bad"),
        cnt(two_plus & ok & (F.col("src") == F.col("dst"))).alias("self_pairs"))


def upload_report(status: DataFrame) -> DataFrame:
    """Per ``upload_id``: uploader, line counts by status and whether to accept the upload."""
    s = F.col("status")
    agg = status.groupBy("upload_id").agg(
        F.first("uploader_id", ignorenulls=True).alias("uploader_id"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == "edge", 1)).alias("edges"), F.count(F.when(s == "skipped", 1)).alias("skipped"),
        F.count(F.when(s == "bad", 1)).alias("bad"))
    return agg.withColumn("accepted", (F.col("bad") == 0) & (F.col("edges") >= 1))


def endpoint_counts(follows: DataFrame) -> DataFrame:
    """``(vertex, as_src, as_dst)``: rows naming each non-null id on each side."""
    ends = F.array(F.struct(F.col("src").alias("vertex"), F.lit(1).alias("s"), F.lit(0).alias("d")),
                   F.struct(F.col("dst").alias("vertex"), F.lit(0).alias("s"), F.lit(1).alias("d")))
    return (follows.select(F.inline(ends)).where(F.col("vertex").isNotNull())
            .groupBy("vertex").agg(F.sum("s").cast("bigint").alias("as_src"),
                                   F.sum("d").cast("bigint").alias("as_dst")))


def dangling_endpoints(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ids named by follow rows with no accounts row: ``(account_id, as_src, as_dst)``."""
    known = accounts.select(F.col("account_id").alias("vertex"))
    return (endpoint_counts(follows).join(known, "vertex", "left_anti")
            .select(F.col("vertex").alias("account_id"), "as_src", "as_dst"))


def follow_quality(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """One-row profile of a follow table: nulls, loops, repeats, reciprocity, dangling ids,
    late loads."""
    src, dst = F.col("src"), F.col("dst")
    both = src.isNotNull() & dst.isNotNull()
    counts = endpoint_counts(follows)
    known = accounts.select(F.col("account_id").alias("vertex"), F.lit(True).alias("_k"))
    flags = (counts.join(known, "vertex", "left")
             .select("vertex", (F.col("as_src") + F.col("as_dst")).alias("weight"),
                     F.col("_k").isNull().alias("missing")))
    hot = hot_vertices(flags, "weight")
    table = flags.select("vertex", "missing")
    x = join_on_vertex(follows, "src", table.withColumnRenamed("missing", "src_missing"), hot, "left")
    x = join_on_vertex(x, "dst", table.withColumnRenamed("missing", "dst_missing"), hot, "left")
    late = F.col("loaded_at") > F.col("followed_at") + F.expr("INTERVAL 2 DAYS")
    base = x.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~both, 1)).alias("null_endpoint"),
        F.count(F.when(both & (src == dst), 1)).alias("self_follows"),
        F.count(F.when(both, 1)).alias("_nonnull"),
        F.count(F.when(F.coalesce("src_missing", F.lit(False)) | F.coalesce("dst_missing", F.lit(False)), 1))
        .alias("dangling"),
        F.count(F.when(late, 1)).alias("late"))
    distinct_rows = follows.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    pairs = follows.where(both).select("src", "dst").distinct()
    distinct_pairs = pairs.agg(F.count(F.lit(1)).alias("_distinct_pairs"))
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    recip = (pairs.where(src != dst).groupBy(a.alias("a"), b.alias("b")).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.when(F.col("n") == 2, 2)), F.lit(0)).cast("bigint").alias("reciprocal_pairs")))
    r = one_row(base, distinct_rows, distinct_pairs, recip)
    return r.select("rows", "null_endpoint", "self_follows",
                    (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
                    (F.col("_nonnull") - F.col("_distinct_pairs")).alias("repeated_pairs"),
                    "reciprocal_pairs", "dangling", "late")


def repeated_follows(follows: DataFrame) -> DataFrame:
    """Pairs loaded more than once: rows, first and last follow time, distinct times."""
    kept = follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return (kept.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("followed_at").alias("first_followed_at"),
                 F.max("followed_at").alias("last_followed_at"),
                 F.countDistinct("followed_at").alias("distinct_times"))
            .where(F.col("rows") >= 2))


def clean_follows(follows: DataFrame) -> DataFrame:
    """One row per directed pair: earliest follow and load time and the number of rows."""
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    return (follows.where(ok).groupBy("src", "dst")
            .agg(F.min("followed_at").alias("followed_at"), F.min("loaded_at").alias("loaded_at"),
                 F.count(F.lit(1)).alias("rows")))


def rejected_follows(follows: DataFrame) -> DataFrame:
    """Rows that are no follow: a null endpoint or a self-follow."""
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    return follows.where(~ok)
