"""Token counts of whole texts, as the tokenizers library gives them.

Many tokenizers drop white space and never join characters across it. A text's count is then the sum
over its words, and each distinct word is encoded once: words are found and hashed for a whole slice of
texts at a time, and their counts are kept in a table of fixed size.

Other tokenizers make white space part of their tokens. With these, whole texts are encoded.

Special strings such as ``<|endoftext|>`` hold no white space, so they lie within one word
and are counted as the tokenizer counts them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.hashing import byte_codes, spans_hash, utf8_slices, word_bounds
from triangulum.llm.memo import Memo

TOKEN_LIMIT = 2048


# Cuts out words, single digits and runs of other characters; white space falls away.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
DROPS_SPACE = (
    {"type": "Split", "pattern": {"Regex": WORD_PIECES}, "behavior": "Removed", "invert": True},
    {"type": "WhitespaceSplit"},
)
KEEPS_WORDS_APART = (
    {"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})


def counts_by_word(spec: dict) -> bool:
    """Whether the tokenizer of this file content surely gives a text the tokens of its words.

    Only steps known to treat each word alone count; any other step means no.
    """
    steps = lambda part, inner: part.get(inner, [part]) if part else []
    first, *others = steps(spec.get("pre_tokenizer"), "pretokenizers") or [None]
    return (first in DROPS_SPACE and all(s["type"] == "ByteLevel" for s in others)
            and all(s in KEEPS_WORDS_APART for s in steps(spec.get("normalizer"), "normalizers"))
            and not any(re.search(r"\s", t["content"]) for t in spec.get("added_tokens", [])))


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in ``file`` does, without special tokens."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(file, encoding="utf-8") as f:
            self._by_word = counts_by_word(json.load(f))
        self._known = Memo()

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens per row; a null or empty text has none."""
        count = self._of_words if self._by_word else self._encoded
        parts = [count(data, offsets) for _, _, data, offsets in utf8_slices(column)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _encoded(self, data: np.ndarray, bounds: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
        """Tokens of each stretch from ``bounds`` to ``ends``, by default to the next bound."""
        starts, ends = (bounds[:-1], bounds[1:]) if ends is None else (bounds, ends)
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        return np.array([len(x) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)

    def _of_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, ends, first = word_bounds(data, offsets)
        words = spans_hash(byte_codes(False)[data], starts, ends)
        total = np.zeros(len(words) + 1, np.int64)
        np.cumsum(self._known.get(words, lambda where: self._encoded(data, starts[where], ends[where])), out=total[1:])
        return np.diff(total[first])


@lru_cache(2)
def token_counter(file: str) -> TokenCounter:
    """One counter per worker process, kept for its next tasks."""
    return TokenCounter(file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_bytes, n_tokens)``, one row per row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8. Null and empty texts have 0 of both; repeated
    rows stay repeated; other columns are ignored. ``tokenizer_file`` must be readable on
    every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = token_counter(tokenizer_file).counts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counted, pa.int64())], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(run, f"key {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
