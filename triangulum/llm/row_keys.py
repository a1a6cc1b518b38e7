"""Keys for rows that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.session import materialize

FIRST = 1 << 62  # far above ids that count up, so rows with a key come first


def with_row_keys(rows: DataFrame, key: str, name: str = "_row") -> DataFrame:
    """``rows`` with the column ``name``: the integer ``key``, or a number of its own where that is null.

    Rows without a key are written once, so that they keep their numbers in every later read.
    """
    missing = rows.where(F.col(key).isNull()).withColumn(name, F.monotonically_increasing_id() + F.lit(FIRST))
    return (rows.where(F.col(key).isNotNull()).withColumn(name, F.col(key).cast("bigint"))
            .union(materialize(missing, "rows-without-key")))
