"""Remove every row that names an erased account, in an id column or anywhere in a line of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.skew import hot_vertices, join_on_vertex
from triangulum.session import Rounds, materialize


def erase_accounts(rows: DataFrame, erased: DataFrame, ids: Sequence[str] = (), text: str | None = None) -> DataFrame:
    """The rows of ``rows`` that name none of the accounts in ``erased(vertex)``, written to a new table.

    ``ids`` are columns of account ids. A line in the column ``text`` names an account by a whole run of ASCII digits with the
    id's value; signs, leading zeros and what stands around it don't matter. Columns, repeated rows and nulls stay as they are.
    """
    rounds = Rounds(rows.sparkSession, "rows-to-check")
    row = "_row"
    while row in rows.columns:
        row += "_"
    numbered = rounds.keep(rows.withColumn(row, F.monotonically_increasing_id()))
    erased = rounds.keep(erased.where("vertex is not null").select("vertex").distinct())
    named = []
    if ids:
        named.append(_naming(numbered.select(row, F.explode(F.array(*ids)).alias("id")), erased))
    if text:
        # Below zero there is room for the size of every 64-bit id; longer runs become null and match nothing.
        runs = F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit("[0-9]+"), 0)))
        values = numbered.select(row, runs.alias("run")).select(row, F.concat(F.lit("-"), "run").try_cast("bigint").alias("id"))
        below = F.when(F.col("vertex") > 0, -F.col("vertex")).otherwise(F.col("vertex"))
        named.append(_naming(values, erased.select(below.alias("vertex")).distinct()))
    gone = named[0] if len(named) == 1 else named[0].unionByName(named[1])
    kept = materialize(numbered.join(gone.distinct(), row, "left_anti").select(*rows.columns), "kept-rows")
    rounds.drop_except()
    return kept


def _naming(mentions: DataFrame, erased: DataFrame) -> DataFrame:
    """The mentions, rows with an ``id``, of erased accounts, without that column."""
    mentions = mentions.where("id is not null")
    hot = hot_vertices(mentions.groupBy(F.col("id").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
    return join_on_vertex(mentions, "id", erased, hot).drop("id")
