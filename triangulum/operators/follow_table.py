"""The current follow set as a table kept up to date by merging the change feed.

Rows are ``(src, dst, present, followed_at, decided_at, decided_id, changed_batch,
prev_present)``: an unfollow keeps the pair as a row with ``present = false``, so a merge can
delete without emptying a bucket, and ``(decided_at, decided_id)`` records the event that
decided the pair. An event only changes a pair when it is later than that decision, which
makes merges independent of arrival order and safe to repeat. ``changed_batch`` and
``prev_present`` record which merge last changed the pair and its state before, so the
changes of one merge can be read back exactly even after the merge was repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.operators.changes import FOLLOW, latest_per_pair, snapshot_pairs, valid_changes
from triangulum.sources import keyed_table

KEYS = ["src", "dst"]


SNAPSHOT_BATCH = -1


def snapshot_rows(follows: DataFrame) -> DataFrame:
    return snapshot_pairs(follows).select(
        "src", "dst", F.lit(True).alias("present"), "followed_at",
        F.lit(None).cast("timestamp").alias("decided_at"), F.lit(None).cast("bigint").alias("decided_id"),
        F.lit(SNAPSHOT_BATCH).cast("bigint").alias("changed_batch"), F.lit(True).alias("prev_present"))


def _applier(batch_id: int):
    return lambda current, upd: _apply(current, upd, batch_id)


def _apply(current: DataFrame | None, upd: DataFrame, batch_id: int) -> DataFrame:
    """Apply each pair's latest event when it is later than the pair's recorded decision."""
    ev = upd.select("src", "dst", "bucket", F.col("op").alias("_op"), F.col("event_at").alias("_at"),
                    F.col("change_id").alias("_id"))
    if current is None:
        x = ev.select("*", F.lit(None).cast("boolean").alias("present"),
                      F.lit(None).cast("timestamp").alias("followed_at"),
                      F.lit(None).cast("timestamp").alias("decided_at"), F.lit(None).cast("bigint").alias("decided_id"),
                      F.lit(None).cast("bigint").alias("changed_batch"), F.lit(None).cast("boolean").alias("prev_present"))
    else:
        x = current.join(ev, [*KEYS, "bucket"], "full")
    later = F.col("_at").isNotNull() & (
        F.col("decided_at").isNull()
        | (F.struct(F.col("_at"), F.col("_id")) > F.struct(F.col("decided_at"), F.col("decided_id"))))
    follow = F.col("_op") == FOLLOW
    return x.select(
        "src", "dst", "bucket",
        F.when(later, follow).otherwise(F.col("present")).alias("present"),
        F.when(later & follow, F.col("_at")).otherwise(F.col("followed_at")).alias("followed_at"),
        F.when(later, F.col("_at")).otherwise(F.col("decided_at")).alias("decided_at"),
        F.when(later, F.col("_id")).otherwise(F.col("decided_id")).alias("decided_id"),
        F.when(later, F.lit(batch_id)).otherwise(F.col("changed_batch")).cast("bigint").alias("changed_batch"),
        F.when(later, F.coalesce(F.col("present"), F.lit(False))).otherwise(F.col("prev_present")).alias("prev_present"))


def create_follow_table(spark: SparkSession, path: str, follows: DataFrame,
                        buckets: int = keyed_table.BUCKETS) -> None:
    """Load the snapshot as the first version of the follow table."""
    keyed_table.merge_rows(spark, path, snapshot_rows(follows), KEYS,
                           lambda current, upd: upd, buckets)


def merge_changes(spark: SparkSession, path: str, changes: DataFrame, batch_id: int = 0,
                  buckets: int = keyed_table.BUCKETS) -> None:
    """Merge a batch of change events into the follow table: insert, update and delete.

    Invalid events are ignored; repeated events count once; rerunning is a no-op.
    ``batch_id`` labels the merge in ``changed_batch``; give each merge a new, larger one.
    """
    keyed_table.merge_rows(spark, path, latest_per_pair(valid_changes(changes)), KEYS, _applier(batch_id), buckets)


def edge_changes(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Undirected edges that merge ``batch_id`` added or removed: ``(a, b, added)``.

    An undirected edge is present when either direction is. Pairs the merge did not change
    keep their state, so the reverse direction of a changed pair is read as it is.
    """
    rows = keyed_table.read_table(spark, path)
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    changed = rows.where(F.col("changed_batch") == batch_id).select(a.alias("a"), b.alias("b")).distinct()
    was = F.when(F.col("changed_batch") == batch_id, F.col("prev_present")).otherwise(F.col("present"))
    both = (rows.select(a.alias("a"), b.alias("b"), was.cast("int").alias("old"), F.col("present").cast("int").alias("new"))
            .join(changed, ["a", "b"], "left_semi")
            .groupBy("a", "b").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    return both.where(F.col("old") != F.col("new")).select("a", "b", (F.col("new") == 1).alias("added"))


def present_follows(spark: SparkSession, path: str) -> DataFrame:
    """The current follow set ``(src, dst, followed_at)``."""
    return keyed_table.read_table(spark, path).where("present").select("src", "dst", "followed_at")
