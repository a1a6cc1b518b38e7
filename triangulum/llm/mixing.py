"""Mixing sources to target weights by hash thresholds.

Each document has a fixed place between 0 and 2**48, a hash of its key. A source's target is met
by whole passes over the source plus one more copy of the documents placed below a threshold.
The threshold comes from a histogram of sizes by source and leading 12 bits of the place; only
the bucket in which the budget ends is refined, by the next 12 bits, four times in all. No
document is sorted, and reruns take the same documents.

A large document at the threshold would miss the target. So large documents are taken first, up to their share of the budget. Small
ones then fill what is left, and those placed behind their threshold that are small enough fill the last rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triangulum.session import materialize

MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)
STEP_BITS, STEPS = 12, 4
LARGE = 16  # documents with more than this part of their source's words are taken first
FILLS = 3   # large ones, small ones, and such as fit into the last rest
WORD = r"[^\x20\x09-\x0D]+"


def words_in(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def place_of(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - STEP_BITS * STEPS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)``, one row per source of ``sizes(source, size)``.

    Sources by code point, null last, weigh ``weights`` in turn and share the total size. A
    target stops at ``max_repeats`` times its source's size; the excess goes to the others by
    weight. So a target is the lesser of that bound and a common level times the weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    bound = F.col("source_size") * max_repeats
    rows = totals.select("source", "source_size", bound.alias("bound"),
                         F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"))
    # Sources reach their bound in the order of bound / weight as the common level rises.
    rising = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    full, rest = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(full), F.lit(0)))
             / F.sum("weight").over(rest))
    # Holding back a source that has room only lowers the level, so the highest fitting one is right.
    rows = rows.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))).over(everything))
    return rows.select("source", "source_size",
                       F.least(F.col("bound").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often to take each document, per source.

    ``sizes`` has ``source``, ``size`` and ``place`` (see :func:`place_of`) and is scanned once
    per refinement, so it should be a written table. The result adds to
    :func:`source_targets` the columns ``passes`` (copies of every document) and ``once_more``: documents with
    ``start <= place < end`` and more than ``above`` but at most ``largest`` words, for any entry of this list, are taken once more.
    """
    targets = source_targets(sizes, weights, max_repeats)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    whole = F.lit(1 << STEP_BITS * STEPS)
    limits = targets.select(F.col("source").alias("s"), (F.col("source_size") / LARGE).alias("limit"))
    large = (sizes.join(limits, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") > F.col("limit")))
             .groupBy("s").agg(F.sum("size").alias("large")))
    more = F.col("target") - passes * F.col("source_size")
    first = F.coalesce(more * F.col("large") / F.col("source_size"), F.lit(0.0))
    plan = targets.join(large, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", passes.alias("passes"), F.lit(0).cast("bigint").alias("start"), (F.col("source_size") / LARGE).alias("above"),
        F.col("source_size").cast("double").alias("largest"), first.alias("budget"), (more - first).alias("kept_back"),
        F.array().cast("array<struct<start bigint, end bigint, above double, largest double>>").alias("once_more"))
    for fill in range(1, FILLS + 1):
        plan = materialize(plan.withColumn("end", F.lit(0).cast("bigint")), "mix-plan")
        for step in range(1, STEPS + 1):
            shift = STEP_BITS * (STEPS - step)
            # At the first step every document is in the one bucket that is open.
            opened = plan.select(F.col("source").alias("s"), F.col("end").alias("open"), "budget", "start", "above", "largest")
            inside = (sizes.join(opened, F.col("source").eqNullSafe(F.col("s")) & (F.col("place") >= F.col("start")) & (F.col("size") > F.col("above")) & (F.col("size") <= F.col("largest"))
                                 & (F.shiftright("place", shift + STEP_BITS) == F.shiftright("open", shift + STEP_BITS)))
                      .groupBy("source", "budget", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("held")))
            up_to = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
            ends = (inside.withColumn("up_to", up_to)
                    .groupBy("source").agg(
                        # The first bucket that the budget does not cover whole, and what is left for it.
                        F.min(F.when(F.col("up_to") > F.col("budget"), F.struct(
                            "bucket", (F.col("budget") - F.col("up_to") + F.col("held")).alias("left"), "held"))).alias("found"))
                    .select(F.col("source").alias("s"), "found"))
            # The document at the end is taken or left, whichever is nearer; but among small ones it must leave a rest to fill.
            last = fill != 2 and step == STEPS
            take_end = (F.col("found.left") * 2 > F.col("found.held")).cast("bigint") if last else F.lit(0)
            plan = materialize(plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "passes", "start", "above", "largest", "kept_back", "once_more",
                F.coalesce(F.shiftleft(F.col("found.bucket") + take_end, shift), whole if step == 1 else F.col("end")).alias("end"),
                F.coalesce(F.col("found.left") - take_end * F.col("found.held"), "budget").alias("budget")), "mix-plan")
        plan = plan.withColumn("once_more", F.concat("once_more", F.array(F.struct("start", "end", "above", "largest"))))
        rest = F.col("budget") + F.col("kept_back")
        small = (F.lit(0), F.col("above")) if fill == 1 else (F.col("end"), rest)
        plan = plan.select("source", "source_size", "target", "passes", small[0].cast("bigint").alias("start"), F.lit(0.0).alias("above"),
                           small[1].alias("largest"), rest.alias("budget"), F.lit(0.0).alias("kept_back"), "once_more")
    return plan.select("source", "source_size", "target", "passes", "once_more")


def copies_of(place: Column, size: Column) -> Column:
    more = F.exists("once_more", lambda r: (r["start"] <= place) & (place < r["end"]) & (size > r["above"]) & (size <= r["largest"]))
    return (F.col("passes") + more.cast("bigint")).cast("int")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Size, target and copies of every document of the mix.

    Returns ``(key, source, size, source_size, target, copies)``, one row per row of ``docs``.
    ``size`` is the number of words (0 for null and empty texts). Each source's taken words
    differ from its target by at most half the size of a document that was small enough for the last rest of the budget, or
    by that rest if no document was. No document is taken more than ``max_repeats`` times. Rows of one key are taken alike.
    """
    sizes = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                    words_in(text).alias("size"), place_of(key).alias("place")), "mix-sizes")
    plan = mixing_plan(sizes, weights, max_repeats).withColumnRenamed("source", "s")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        copies_of(F.col("place"), F.col("size")).alias("copies"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
