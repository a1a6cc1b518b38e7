"""Gap-free numbers for sparse keys, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triangulum.session import materialize

# The id function numbers the rows of a partition in its lowest 33 bits.
ROW_BITS = (1 << 33) - 1


def number_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Each distinct key once with ``number``: how many distinct keys sort before it.

    The keys are cut into ranges, each range is sorted by one task, and the sizes of the earlier
    ranges are added. Only those sizes, one per shuffle partition, are brought together. The
    sorted keys are written first, so that a repeated task can't number them differently.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.select(*keys).distinct().repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
              .select(*keys, F.spark_partition_id().alias("_range"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS)).alias("_row")))
    placed = materialize(placed, "numbered-keys")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
              .select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")))
    return placed.join(F.broadcast(starts), "_range").select(*keys, (F.col("_start") + F.col("_row")).alias("number"))
