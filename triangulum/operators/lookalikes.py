"""Accounts whose name is nearly that of a verified account.

Two names within two edits of each other become equal once at most two characters are taken out of each. So names meet under
their hashed *remains*: the name itself and what is left without one or two characters. Long names have too many
of these. They are cut in half instead: one half holds at most one edit, so remains without one character suffice.
Each distinct name is looked at once, however many accounts bear it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from triangulum.session import materialize

SHORT = 10    # verified names below this length allow one edit only
WHOLE = 24    # verified names up to this length meet whole, longer ones by their halves


@F.pandas_udf(StringType())
def comparable(names: pd.Series) -> pd.Series:
    """Unicode form NFKC in lower case, with single spaces between the words; null and blank names become null."""
    return names.map(lambda n: None if n is None else " ".join(unicodedata.normalize("NFKC", n).lower().split()) or None)


def without_one(name: Column) -> Column:
    """``name`` and all that is left of it without one character."""
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                      lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_union(F.array(name), cut)


def remains(names: DataFrame, verified: bool) -> DataFrame:
    """``names(field, name)`` with one row per ``key``. A verified name shares one with each name within its edits."""
    name, size = F.col("name"), F.length("name")
    # An unverified name may be two characters longer or shorter than the verified one.
    slack = 0 if verified else 2
    one, two = without_one(name), F.array_distinct(F.flatten(F.transform(without_one(name), without_one)))
    whole = F.when(size < SHORT - slack, one).otherwise(two)
    if verified:  # the other name's half may be one longer or shorter than half of this one, and hold one edit
        lengths = F.sequence(F.greatest(size.cast("int") / 2 - 2, F.lit(1)).cast("int"), F.floor(size / 2 + 2.5).cast("int"))
    else:
        lengths = F.array(F.floor(size / 2).cast("int"))
    heads = F.flatten(F.transform(lengths, lambda n: without_one(F.substring(name, F.lit(1), n))))
    other = lengths if verified else F.array((size - F.floor(size / 2)).cast("int"))
    tails = F.flatten(F.transform(other, lambda n: without_one(F.substring(name, size - n + 1, n))))
    hashed = lambda keys, kind: F.transform(keys, lambda k: F.xxhash64(k, F.lit(kind)))
    empty = F.array().cast("array<bigint>")
    keys = F.concat(F.when(size <= WHOLE + slack, hashed(whole, 0)).otherwise(empty),
                    F.when(size > WHOLE - slack, F.concat(hashed(heads, 1), hashed(tails, 2))).otherwise(empty))
    return names.select("field", "name", F.explode(F.array_distinct(keys)).alias("key"))


def impersonating_accounts(accounts: DataFrame) -> DataFrame:
    """``(account_id, verified_id, field, edits)``: unverified accounts whose handle or display name is nearly a verified account's.

    ``edits`` counts inserted, deleted and replaced characters between the :func:`comparable` names: at most 2, or 1 if the
    verified name has under 10 characters. Null and blank names match nothing.
    """
    fields = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in ("handle", "display_name")]))
    named = materialize(accounts.select("account_id", "verified", fields).withColumn("name", comparable("name")).where("name is not null"), "names")
    known, others = named.where("verified"), named.where("not verified")
    distinct = lambda rows: rows.select("field", "name").distinct()
    near = (remains(distinct(others), False).join(remains(distinct(known), True).withColumnRenamed("name", "model"), ["field", "key"])
            .select("field", "name", "model").distinct())
    near = near.withColumn("edits", F.levenshtein("name", "model", 2)).where(
        (F.col("edits") >= 0) & ((F.col("edits") < 2) | (F.length("model") >= SHORT)))
    near = materialize(near, "near-names")
    return (near.join(others, ["field", "name"]).join(known.select("field", F.col("name").alias("model"), F.col("account_id").alias("verified_id")),
                                                     ["field", "model"]).select("account_id", "verified_id", "field", "edits"))
