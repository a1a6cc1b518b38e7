"""Preparing a document collection for training: each stage reads all that the one before kept.

``run(spark, tables)`` applies the stages to the table ``documents``. Every stage takes the session, the
documents so far and the folder of the tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.bpe import decode_texts, encode_texts
from triangulum.llm.mixing import mix_sources
from triangulum.llm.near_duplicates import near_duplicates
from triangulum.llm.quality import CUT_OFF, fit_quality, score_quality
from triangulum.llm.repeated_passages import drop_repeated_passages
from triangulum.llm.row_keys import with_row_keys
from triangulum.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, model, score="_score").where(F.col("_score") >= CUT_OFF).drop("_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; one without id only if none has any."""
    rows = with_row_keys(docs, "doc_id")
    kept = near_duplicates(rows, key="_row").where("kept").select("_row").distinct()
    return rows.join(kept, "_row").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that occurred before out of the texts; documents with nothing left go."""
    cut = drop_repeated_passages(docs, split_characters=False)
    # Untouched texts stay as they are, null included.
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    cut = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.where("n_removed = 0 or trim(text) != ''").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for, as repeated rows."""
    rows = with_row_keys(docs, "doc_id")
    copies = materialize(mix_sources(rows, key="_row").where("copies > 0").select("_row", "copies").distinct(), "copies")
    taken = rows.join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))).select(docs.columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = decode_texts(encode_texts(docs.select("doc_id", "source", "text"), file), file)
    return encoded.select("doc_id", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_to_weights),
    ("token ids", encode_for_training),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
